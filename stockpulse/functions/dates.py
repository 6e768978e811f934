"""Reading date texts, calendars and calendar fields.

Source dates arrive as text in a few layouts.  A text is read only when it
matches one layout completely and names a real date and time; everything
else is null, so callers can quarantine or drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice `fecha` reads in exactly these layouts: YYYY-MM-DDTHH:MM:SS,
# YYYY-MM-DD HH:MM:SS or YYYY-MM-DD.
INVOICE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?\z"

# Stock-document `fechaRegistro` reads in exactly these layouts (all UTC):
# YYYY-MM-DD, YYYY-MM-DDTHH:MM:SS.fffZ or YYYY-MM-DD HH:MM:SS.
CAPTURE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}\.\d{3}Z| \d{2}:\d{2}:\d{2})?\z"


def _read_layouts(text: Column, pattern: str) -> Column:
    """Timestamp of a text that matches ``pattern`` as a whole and names a
    real date and time; null otherwise.

    All layouts begin with a ``YYYY-MM-DD`` day and an optional ``HH:MM:SS``
    time, 19 characters that a cast reads several times faster than a format
    does.  There is no year 0.
    """
    return F.when(text.rlike(pattern) & ~text.startswith("0000"), F.substring(text, 1, 19).try_cast("timestamp"))


def invoice_time(col: str | Column = "fecha") -> Column:
    text = F.col(col) if isinstance(col, str) else col
    return _read_layouts(text, INVOICE_DATE_PATTERN)


def capture_time(col: str | Column = "fechaRegistro") -> Column:
    text = F.col(col) if isinstance(col, str) else col
    return _read_layouts(text, CAPTURE_DATE_PATTERN)


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range(start: dt.date, end: dt.date) -> Column:
    """Array of every day in [start, end]; raises when start > end."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))


def iso_year(col: str | Column) -> Column:
    """ISO-8601 week-numbering year: the year of the Thursday of the date's week."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(F.date_add(c, 3 - ((F.dayofweek(c) + 5) % 7)))


def iso_week(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.weekofyear(c)


def days_in_month(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofmonth(F.last_day(c))


def default_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Default reporting window ending ``as_of``: before the 15th it starts on
    the 15th of the previous month (December of the previous year in
    January), otherwise on the 1st of the month."""
    as_of = as_date(as_of)
    if as_of.day < 15:
        year, month = (as_of.year - 1, 12) if as_of.month == 1 else (as_of.year, as_of.month - 1)
        return dt.date(year, month, 15), as_of
    return as_of.replace(day=1), as_of
