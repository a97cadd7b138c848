"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A calendar date as ISO text, optionally with a midnight time suffix.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def parse_iso_date(col: Column | str) -> Column:
    """Text to date when it is a real ``yyyy-MM-dd`` date, optionally followed
    by `` 00:00:00``; anything else (impossible dates, ``NA``, empty text,
    other layouts) becomes null. Never raises, even with ANSI mode on."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def days_between(end: str, start: str) -> Column:
    """Whole days from ``start`` to ``end``; null when either is null."""
    return F.datediff(F.col(end), F.col(start))
