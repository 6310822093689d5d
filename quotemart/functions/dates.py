"""Date expressions. None of them depends on the current time or the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    explode,
    expr,
    format_string,
    lit,
    month,
    sequence,
    when,
    year,
)


def compact_date_sql(text: str) -> str:
    """Build SQL that parses a string expression as a yyyyMMdd date, returning null for invalid input."""
    iso_date = f"concat(substring({text}, 1, 4), '-', substring({text}, 5, 2), '-', substring({text}, 7, 2))"
    is_compact = f"length({text}) = 8 AND {text} RLIKE '^(?!0000)[0-9]{{8}}'"
    return f"CASE WHEN {is_compact} THEN try_cast({iso_date} AS date) END"


def parse_compact_date(text: str) -> Column:
    """Parse a yyyyMMdd string column or expression as a date, returning null for invalid input."""
    return expr(compact_date_sql(text))


def format_day_first(day: Column) -> Column:
    """Format a date as ddMMyyyy."""
    return format_string("%02d%02d%04d", dayofmonth(day), month(day), year(day))


def previous_weekday(day: Column) -> Column:
    """Return the last weekday (Monday to Friday) before `day`. Holidays are not skipped."""
    monday, sunday = 0, 6
    weekday = F.weekday(day)
    return date_sub(
        day, when(weekday == monday, 3).when(weekday == sunday, 2).otherwise(1)
    )


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per day from `start` to `end` inclusive, or no rows if the range is empty."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))


def date_parts(column: str) -> list[Column]:
    """Extract `year`, `quarter`, `month` and `day` columns from a date column."""
    return [
        expr(f"{part}(`{column}`) AS {part}")
        for part in ("year", "quarter", "month", "day")
    ]
