"""Audits of landed archives and quote files, to be run before or after loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    isnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    trunc,
    unix_date,
    when,
)

from quotemart.functions.archive_names import archive_date, archive_year
from quotemart.layout import QUOTE_FIELDS, RECORD_LENGTH
from quotemart.operators.joins import broadcast_daily, null_safe_semi_join
from quotemart.schema import DATE
from quotemart.scratch import frees_scratch, materialize
from quotemart.sources.archives import ARCHIVE_KEY, InspectedArchives, archive_statuses
from quotemart.sources.fixed_width import is_blank_line
from quotemart.sources.landing import Landing
from quotemart.sources.quote_files import drop_header_and_trailer

# Line prefixes that identify the three record types.
_HEADER, _QUOTE, _TRAILER = "00", "01", "99"


def _audit_landing(kind: str, landing: Landing, period: Column) -> DataFrame:
    archives = landing.archives()
    statuses = archive_statuses(archives.filter(period.isNotNull()), landing.encoding)
    misnamed = archives.filter(period.isNull()).selectExpr(
        *ARCHIVE_KEY, "'bad_name' AS status"
    )
    return statuses.unionByName(misnamed, allowMissingColumns=True).selectExpr(
        f"'{kind}' AS kind", "*"
    )


def audit_archive_integrity(
    yearly_landing: Landing, daily_landing: Landing
) -> DataFrame:
    """Validate every landed file and return its status: 'sound' if valid, otherwise the failure reason."""
    return _audit_landing("yearly", yearly_landing, archive_year()).union(
        _audit_landing("daily", daily_landing, archive_date())
    )


@frees_scratch
def reconcile(landing: Landing, stage: DataFrame) -> DataFrame:
    """Reconcile the valid daily archives with the staging table for each date they contain, counting duplicates."""
    inspected = InspectedArchives(
        landing.archives().filter(archive_date().isNotNull()), landing.encoding
    )
    dates = inspected.parcels().select(DATE).distinct()
    # A literal lower bound lets the scan skip older data. The first of a month is valid in every calendar system.
    first_day = dates.agg(unix_date(trunc(F.min(DATE), "month"))).first()[0]
    recent_quotes = stage.filter(
        (col(DATE) >= date_from_unix_date(lit(first_day))) | isnull(DATE)
    )
    staged_quotes = null_safe_semi_join(recent_quotes, broadcast_daily(dates), [DATE])
    combined_quotes = (
        inspected.quotes()
        .selectExpr(*QUOTE_FIELDS, "true AS archived")
        .union(staged_quotes.selectExpr(*QUOTE_FIELDS, "false"))
    )
    quote_counts = combined_quotes.groupBy(*QUOTE_FIELDS).agg(
        expr("count_if(archived) AS in_archives"),
        expr("count_if(NOT archived) AS in_stage"),
    )
    daily_totals = quote_counts.groupBy(DATE).agg(
        F.sum("in_archives").alias("archive_rows"),
        F.sum("in_stage").alias("stage_rows"),
        F.sum(least("in_archives", "in_stage")).alias("matched_rows"),
    )
    return materialize(daily_totals).selectExpr(
        "*",
        "archive_rows - matched_rows AS only_in_archives",
        "stage_rows - matched_rows AS only_in_stage",
    )


def audit_file_structure(lines: DataFrame) -> DataFrame:
    """Check each file for a header and trailer, and count its wrong-length and duplicate records.

    The header and trailer are dropped by position, so a file missing either silently loses a quote.
    `lost_quotes` counts these dropped quotes.
    """
    nonblank_line_no = when(~is_blank_line(), col("line_no"))
    starts_with = col("line").startswith
    file_stats = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count(nonblank_line_no).alias("n_filled"),
        min_by(starts_with(_HEADER), nonblank_line_no).alias("has_header"),
        max_by(starts_with(_TRAILER), nonblank_line_no).alias("has_trailer"),
        min_by(starts_with(_QUOTE), nonblank_line_no).alias("loses_first"),
        max_by(starts_with(_QUOTE), nonblank_line_no).alias("loses_last"),
    )
    line_counts = drop_header_and_trailer(lines).groupBy("file_id", "line").count()
    record_stats = line_counts.groupBy("file_id").agg(
        F.sum(when(length("line") != RECORD_LENGTH, col("count"))).alias(
            "n_wrong_length"
        ),
        F.sum(col("count") - 1).alias("n_repeated"),
    )
    combined_stats = (
        file_stats.join(record_stats, "file_id", "left").fillna(0).fillna(False)
    )
    return combined_stats.selectExpr(
        "file_id",
        "n_lines",
        "n_lines - n_filled AS n_blank",
        "greatest(n_filled - 2, 0) AS n_records",
        "has_header",
        "has_trailer",
        "bigint(loses_first) + bigint(loses_last AND n_filled > 1) AS lost_quotes",
        "n_wrong_length",
        "n_repeated",
    )
