"""The five standard reports, computed directly from a dataset's staged quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemart.plans import reports
from quotemart.queries import inputs


def top_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ticker by volume for each year, with its company name."""
    return reports.top_volume_by_year(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def top_companies_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by quote count, summed over each company's top five years."""
    return reports.top_companies_by_sessions(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def quotes_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per company."""
    return reports.quotes_per_company(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def highest_price_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share class with the highest price."""
    return reports.highest_price_class(inputs.read_fact(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trade dates by quote count."""
    return reports.busiest_days(inputs.read_fact(spark, data_dir))
