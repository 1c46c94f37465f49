"""Accounting periods and the default periods used by jobs."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


def _month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Period:
    """A range of whole calendar months; ``start`` and ``end`` are both inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if (
            self.start.day != 1
            or self.end != _month_end(self.end)
            or self.end < self.start
        ):
            raise ValueError(f"{self.start} to {self.end} is not a run of whole months")

    @classmethod
    def years(cls, start_year: int, end_year: int | None = None) -> Period:
        """Return one calendar year, or all years from ``start_year`` through ``end_year``."""
        return cls(date(start_year, 1, 1), date(end_year or start_year, 12, 31))

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month that contains ``day``."""
        return cls(day.replace(day=1), _month_end(day))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``2025``, ``2025-03``, or a range of two such values separated by a colon."""
        start_text, separator, end_text = text.partition(":")
        if separator:
            return cls(cls.parse(start_text).start, cls.parse(end_text).end)
        return (
            cls.month(date.fromisoformat(f"{text}-01"))
            if "-" in text
            else cls.years(int(text))
        )

    @property
    def months(self) -> list[date]:
        """The first day of every month, in order."""
        start_index, end_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(start_index, end_index + 1)
        ]

    def __str__(self) -> str:
        return f"{self.start:%Y-%m}:{self.end:%Y-%m}"


# The first accounting year and the year open for posting. All default dates derive from these.
_FIRST, _OPEN = 2021, 2025

OPEN_YEAR = Period.years(_OPEN)
ALL_YEARS = Period.years(_FIRST, _OPEN)
CLOSED_YEARS = Period.years(_FIRST, _OPEN - 1)
EARLIER_CLOSED_YEARS = Period.years(_FIRST, _OPEN - 2)
LAST_CLOSED_YEAR = Period.years(_OPEN - 1)
LAST_CLOSED_HALF_YEAR = Period(date(_OPEN - 1, 7, 1), LAST_CLOSED_YEAR.end)
RETAINED_YEARS = Period.years(_OPEN - 2, _OPEN)
