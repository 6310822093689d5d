"""Intermediate results of the loads and reports, for debugging unexpected output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemart.functions.archive_names import YEARLY_NAME_FORMAT
from quotemart.plans import batches, dimensions, manifests, reports, stage_audits
from quotemart.queries import inputs
from quotemart.schema import COMPANIES
from quotemart.sources import fixed_width, quote_files


def yearly_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that a backfill expects from each feed."""
    return manifests.build_yearly_manifest(
        inputs.open_yearly_landing(spark, data_dir).feeds()
    )


def backfill_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed archives that a backfill reads, with their sizes and SHA-256 checksums."""
    archive_names = [YEARLY_NAME_FORMAT % year for year in manifests.BACKFILL_YEARS]
    archives_df = inputs.open_yearly_landing(spark, data_dir).archives(archive_names)
    return archives_df.selectExpr(
        "feed_id",
        "archive_name",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )


def lines_after_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of each quote file, excluding the first (the header)."""
    return quote_files.drop_header(inputs.read_lines(spark, data_dir))


def lines_before_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of each quote file, excluding the last (the trailer)."""
    return quote_files.drop_trailer(inputs.read_lines(spark, data_dir))


def raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every fixed-width quote record, valid or invalid, into named fields."""
    return fixed_width.extract_fields(
        quote_files.drop_header_and_trailer(inputs.read_lines(spark, data_dir))
    )


def cleaned_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim padding from the raw fields and convert blank values to null."""
    return fixed_width.clean_fields(raw_fields(spark, data_dir))


def overlong_batch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that exceed the staging schema's length limit, with the offending columns."""
    return batches.overlong_columns(inputs.read_batches(spark, data_dir))


def staged_and_pending_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of staged quotes and all batch quotes, which is the input to the key checks."""
    return stage_audits.union_staged_and_pending(
        inputs.read_stage(spark, data_dir), inputs.read_batches(spark, data_dir)
    )


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (ticker, company name) candidates for the company dimension."""
    return dimensions.get_dimension_variants(
        inputs.read_stage(spark, data_dir), COMPANIES
    )


def yearly_ticker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume per ticker and year."""
    return reports.yearly_ticker_volume(inputs.read_fact(spark, data_dir))


def yearly_volume_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank the top `k` tickers by volume for each year."""
    return reports.yearly_volume_leaders(inputs.read_fact(spark, data_dir), k)


def yearly_company_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per company and year."""
    return reports.yearly_company_quote_counts(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def busiest_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five years included in each company's total, ranked by descending quote count."""
    return reports.top_company_years(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def highest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price per share class."""
    return reports.max_price_by_class(inputs.read_fact(spark, data_dir))


def daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per trade date."""
    return reports.daily_quote_counts(inputs.read_fact(spark, data_dir))
