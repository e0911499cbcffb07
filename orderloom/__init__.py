"""Cleaning, warehousing and analytics for marketplace orders, on Apache Spark."""

from orderloom.schema import Tables
from orderloom.session import build_session

__all__ = ["Tables", "build_session"]
