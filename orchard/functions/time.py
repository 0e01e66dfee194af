"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(c: str | Column) -> Column:
    """Read a zone-less UTC wall-clock timestamp as an instant.

    The result is the same whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c.cast("timestamp_ntz")).cast("timestamp")
