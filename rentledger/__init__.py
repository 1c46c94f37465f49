"""Accounting and analytics for real-estate agencies, written as Spark jobs."""

from rentledger.period import Period
from rentledger.session import build_session

__all__ = ["Period", "build_session"]
