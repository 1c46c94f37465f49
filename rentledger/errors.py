"""Exceptions raised by jobs for expected failures."""


class RentLedgerError(Exception):
    """Base class that lets callers distinguish expected job failures from crashes."""


class ConfigurationError(RentLedgerError):
    """A required setting is missing or invalid."""


class SourceError(RentLedgerError):
    """A source table is missing or does not match its declared schema."""


class AccountError(RentLedgerError):
    """A posting account is missing from the chart of accounts, or its code is ambiguous."""


class ClosedPeriodError(RentLedgerError):
    """Titles would be posted to a closed accounting period."""


class QualityError(RentLedgerError):
    """Rows failed the data quality checks required for publishing."""


class PublishError(RentLedgerError):
    """Written rows could not be committed; the previous state is unchanged."""


class CheckpointError(RentLedgerError):
    """A streaming checkpoint is inconsistent with the data in its target."""
