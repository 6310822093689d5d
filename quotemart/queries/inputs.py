"""Helpers that expose a dataset's tables as job inputs: DataFrames, landing zones and warehouses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.plans.dimensions import build_company_dimension, fact_rows
from quotemart.plans.staging import register_external_stage, import_stage
from quotemart.schema import CLASSES, COMPANIES
from quotemart.scratch import new_scratch_path
from quotemart.sources import dataset
from quotemart.sources.dataset import read_table, table_path
from quotemart.sources.landing import Landing, LandingTable
from quotemart.sources.warehouse import Warehouse

# Default query dates: the end dates of the staged history, its final year and the nightly runs.
LAST_STAGED_DAY = date(2023, 12, 28)
END_OF_STAGED_YEAR = date(2023, 12, 31)
LAST_RUN_DAY = date(2024, 1, 15)


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.STAGE_QUOTES)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(read_stage(spark, data_dir))


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_company_dimension(read_stage(spark, data_dir))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.QUOTE_BATCHES)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.QUOTE_LINES)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.REFRESH_RUNS)


def stored_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.STORED_COMPANIES)


def stored_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, dataset.STORED_CLASSES)


def open_yearly_landing(spark: SparkSession, data_dir: str) -> Landing:
    return LandingTable(spark, table_path(data_dir, dataset.YEARLY_ARCHIVES))


def open_daily_landing(spark: SparkSession, data_dir: str) -> Landing:
    return LandingTable(spark, table_path(data_dir, dataset.DAILY_ARCHIVES))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the dataset's staged quotes registered as external staging data."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as transaction:
        register_external_stage(transaction, table_path(data_dir, dataset.STAGE_QUOTES))
    return warehouse


def create_imported_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and copy the dataset's staged quotes into its staging table, partitioned by year."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as transaction:
        import_stage(transaction, read_stage(spark, data_dir))
    return warehouse


def create_dimension_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the dataset's stored company and share class dimensions."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.attach(COMPANIES, table_path(data_dir, dataset.STORED_COMPANIES))
        transaction.attach(CLASSES, table_path(data_dir, dataset.STORED_CLASSES))
    return warehouse
