"""Audits of a dataset's archives, quote files, staged quotes and batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators.profile import profile_columns
from quotemart.plans import file_audits, manifests, stage_audits
from quotemart.plans.dimensions import Calendar
from quotemart.queries import inputs
from quotemart.sources.fixed_width import find_field_problems
from quotemart.sources.quote_files import drop_header_and_trailer


def yearly_archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly archives required for a backfill and whether each has landed."""
    return manifests.get_yearly_archive_status(
        inputs.open_yearly_landing(spark, data_dir)
    )


def daily_archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected archive per nightly run and feed, and whether it landed on time."""
    return manifests.get_daily_archive_status(
        inputs.open_daily_landing(spark, data_dir), inputs.read_runs(spark, data_dir)
    )


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed archive can be loaded and report any failure reason."""
    yearly_landing = inputs.open_yearly_landing(spark, data_dir)
    daily_landing = inputs.open_daily_landing(spark, data_dir)
    return file_audits.audit_archive_integrity(yearly_landing, daily_landing)


def archive_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily archives with the staging table, reporting matched and unmatched quotes per date."""
    return file_audits.reconcile(
        inputs.open_daily_landing(spark, data_dir), inputs.read_stage(spark, data_dir)
    )


def bad_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid field in the quote files that prevents its record from loading."""
    return find_field_problems(
        drop_header_and_trailer(inputs.read_lines(spark, data_dir))
    )


def file_framing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each quote file for a missing header or trailer and for malformed or duplicate lines."""
    return file_audits.audit_file_structure(inputs.read_lines(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate quote keys across staged and pending quotes."""
    return stage_audits.find_quote_key_violations(
        inputs.read_stage(spark, data_dir), inputs.read_batches(spark, data_dir)
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, last_day: date = inputs.END_OF_STAGED_YEAR
) -> DataFrame:
    """Find foreign keys in staged and pending quotes that have no matching dimension row."""
    return stage_audits.find_foreign_key_violations(
        inputs.read_stage(spark, data_dir),
        inputs.read_batches(spark, data_dir),
        inputs.stored_companies(spark, data_dir),
        inputs.stored_classes(spark, data_dir),
        Calendar(last_day),
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers and share classes with conflicting attribute values in the staging table."""
    return stage_audits.find_dimension_conflicts(inputs.read_stage(spark, data_dir))


def session_load_audit(
    spark: SparkSession, data_dir: str, last_day: date = inputs.LAST_STAGED_DAY
) -> DataFrame:
    """Report whether each weekday was staged zero, one or multiple times, and count its late-arriving rows."""
    return stage_audits.audit_trade_date_loads(
        inputs.read_stage(spark, data_dir), Calendar(last_day)
    )


def price_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged quotes with inconsistent price fields."""
    return stage_audits.find_price_violations(inputs.read_stage(spark, data_dir))


def stage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every staging column."""
    return profile_columns(inputs.read_stage(spark, data_dir))


def feed_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily archives delivered on time and intact per feed and month."""
    return manifests.build_delivery_scorecard(
        inputs.open_daily_landing(spark, data_dir)
    )
