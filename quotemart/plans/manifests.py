"""Manifests of expected archives and their delivery status in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
)

from quotemart.functions.archive_names import (
    archive_date,
    daily_archive_name,
    member_name,
    yearly_archive_name,
)
from quotemart.functions.dates import previous_weekday
from quotemart.functions.predicates import first_matching_case
from quotemart.sources.archives import ARCHIVE_KEY, archive_statuses
from quotemart.sources.landing import Landing

BACKFILL_YEARS = range(2018, 2024)
NIGHTLY_HOUR_UTC = 22


def build_yearly_manifest(feeds: DataFrame, years: range = BACKFILL_YEARS) -> DataFrame:
    """Return the archive and member names that a backfill expects for each feed and year."""
    return (
        feeds.withColumn("year", explode(lit(list(years)).cast("array<int>")))
        .withColumn("archive_name", yearly_archive_name(col("year")))
        .withColumn("member_name", member_name())
    )


def build_daily_manifest(runs: DataFrame) -> DataFrame:
    """Add the expected trade date, archive name and member name for each `run_date`."""
    return (
        runs.withColumn("trade_date", previous_weekday(col("run_date")))
        .withColumn("archive_name", daily_archive_name(col("trade_date")))
        .withColumn("member_name", member_name())
    )


def get_yearly_archive_status(
    landing: Landing, years: range = BACKFILL_YEARS
) -> DataFrame:
    """Return the yearly manifest with each archive's `available` flag and size in `n_bytes`."""
    manifest = build_yearly_manifest(landing.feeds(), years)
    sizes = (
        landing.listing().groupBy(*ARCHIVE_KEY).agg(F.max("n_bytes").alias("n_bytes"))
    )
    available = col("n_bytes").isNotNull().alias("available")
    return manifest.join(sizes, list(ARCHIVE_KEY), "left").select(
        *manifest.columns, available, "n_bytes"
    )


def _get_first_arrival_times(landing: Landing) -> DataFrame:
    return (
        landing.listing()
        .groupBy(*ARCHIVE_KEY)
        .agg(F.min("landed_at").alias("landed_at"))
    )


def _at_hour_utc(day: Column, hour: int) -> Column:
    return timestamp_seconds((unix_date(day).cast("bigint") * 24 + hour) * 3600)


def get_daily_archive_status(
    landing: Landing, runs: DataFrame, due_hour_utc: int = NIGHTLY_HOUR_UTC
) -> DataFrame:
    """Classify the expected archive for each run and feed as 'on_time', 'late' or 'missing'."""
    # All feeds share the same archive names, and the set is bounded at one name per calendar weekday.
    manifest = build_daily_manifest(runs)
    names = manifest.agg(collect_set("archive_name")).scalar()
    expected = (
        landing.feeds()
        .withColumn("names", names)
        .selectExpr("feed_id", "explode(names) AS archive_name")
    )
    arrivals = expected.join(
        _get_first_arrival_times(landing), list(ARCHIVE_KEY), "left"
    )

    landed_at = col("landed_at")
    deadline = _at_hour_utc(col("run_date"), due_hour_utc)
    status = first_matching_case(
        {"missing": landed_at.isNull(), "late": landed_at > deadline}, "on_time"
    )
    return arrivals.join(manifest, "archive_name").select(
        "run_id",
        "feed_id",
        "run_date",
        "trade_date",
        "archive_name",
        "member_name",
        status.alias("status"),
    )


def build_delivery_scorecard(
    landing: Landing, due_hour_utc: int = NIGHTLY_HOUR_UTC
) -> DataFrame:
    """Count the due, missing, late, invalid (`n_unsound`) and good daily archives per feed and month.

    If any feed has an archive for a date, every feed is expected to deliver one by `due_hour_utc` on
    the next day. An archive can be both late and invalid, and counts as good if it is neither.
    """
    arrivals = (
        _get_first_arrival_times(landing)
        .withColumn("day", archive_date())
        .dropna(subset="day")
    )
    arrivals = arrivals.withColumn("month_start", trunc("day", "month"))
    # The collected list stays small, with one entry per calendar month.
    months = arrivals.groupBy("month_start").agg(count_distinct("day").alias("n_due"))
    expected = landing.feeds().withColumn(
        "months", months.agg(collect_list(struct(*months.columns))).scalar()
    )

    statuses = archive_statuses(
        landing.archives().filter(archive_date().isNotNull()), landing.encoding
    )
    late = col("landed_at") > _at_hour_utc(col("day"), 24 + due_hour_utc)
    invalid = col("status") != "sound"
    delivered = (
        arrivals.join(statuses, list(ARCHIVE_KEY))
        .groupBy("feed_id", "month_start")
        .agg(
            count("*").alias("n_present"),
            count_if(late).alias("n_late"),
            count_if(invalid).alias("n_unsound"),
            count_if(~late & ~invalid).alias("n_good"),
        )
    )
    scores = (
        expected.select("feed_id", inline("months"))
        .join(delivered, ["feed_id", "month_start"], "left")
        .fillna(0)
    )
    return scores.selectExpr(
        "feed_id",
        "month_start",
        "n_due",
        "n_due - n_present AS n_missing",
        "n_late",
        "n_unsound",
        "n_good",
        "n_good / n_due AS good_share",
    )
