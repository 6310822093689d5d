"""Build and parse quote archive names: `COTAHIST_A{yyyy}.ZIP` (yearly) and `COTAHIST_D{ddMMyyyy}.ZIP` (daily).

Functions that take no arguments read the `archive_name` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    substring,
    when,
)

from quotemart.functions.dates import format_day_first, parse_compact_date

YEARLY_NAME_FORMAT = "COTAHIST_A%04d.ZIP"


def yearly_archive_name(year: Column) -> Column:
    return format_string(YEARLY_NAME_FORMAT, year)


def daily_archive_name(day: Column) -> Column:
    return concat(lit("COTAHIST_D"), format_day_first(day), lit(".ZIP"))


def member_name() -> Column:
    """Return the name of the ZIP member that contains the archive's quotes."""
    return regexp_replace("archive_name", r"\.ZIP\z", ".TXT")


def archive_year() -> Column:
    """Extract the year from a valid yearly archive name, or null for any other name."""
    is_valid_name = col("archive_name").rlike(r"\ACOTAHIST_A[0-9]{4}\.ZIP\z")
    return when(is_valid_name, substring("archive_name", 11, 4).cast("int"))


def archive_date() -> Column:
    """Extract the date from a valid daily archive name, or null for any other name."""
    is_valid_name = col("archive_name").rlike(r"\ACOTAHIST_D[0-9]{8}\.ZIP\z")
    day, month, year = (
        f"substring(archive_name, {pos_and_len})"
        for pos_and_len in ("11, 2", "13, 2", "15, 4")
    )
    return when(is_valid_name, parse_compact_date(f"concat({year}, {month}, {day})"))
