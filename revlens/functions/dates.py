"""Date expressions: calendar parts, day differences, timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Normalise a run date or as-of argument to a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def parse_timestamp(col: Column, fmt: str | None = None, errors: str = "raise") -> Column:
    """Parse text into a timezone-free timestamp.

    Without ``fmt`` ISO dates and date-times are accepted (``2024-01-01``,
    ``2024-01-01T10:00:00``, ``2024-01-01 10:00:00.5``); with ``fmt`` the
    Spark datetime pattern is used.  Text that does not parse fails the job
    with the offending value (``errors="raise"``) or gives null
    (``errors="null"``).  Null stays null.
    """
    if fmt is None:
        parsed = col.cast("string").try_cast("timestamp_ntz")
    else:
        parsed = F.try_to_timestamp(col.cast("string"), F.lit(fmt)).cast("timestamp_ntz")
    if errors == "null":
        return parsed
    if errors != "raise":
        raise ValueError(f"errors must be 'raise' or 'null', not {errors!r}")
    failure = F.raise_error(F.concat(F.lit("cannot parse timestamp: "), col.cast("string")))
    return F.when(col.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def calendar_parts(col: Column, prefix: str) -> dict[str, Column]:
    """Calendar year, month, quarter, ISO-8601 week and full English weekday.

    The year is the calendar year while the week is the ISO week, so
    2024-12-30 is year 2024, week 1, and 2021-01-01 is year 2021, week 53.
    Null input gives null parts.
    """
    return {
        f"{prefix}_year": F.year(col),
        f"{prefix}_month": F.month(col),
        f"{prefix}_quarter": F.quarter(col),
        f"{prefix}_week": F.weekofyear(col),
        f"{prefix}_weekday": F.date_format(col, "EEEE"),
    }
