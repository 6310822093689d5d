"""Readers for a dataset: a directory of warehouse input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemart.schema import BATCH_COLUMNS, CLASSES, COMPANIES, STAGE, Table
from quotemart.sources.files import escape_glob

STREAM_OPTIONS = {
    # Limit the micro-batch size so that a stream with a large backlog commits incrementally.
    "maxFilesPerTrigger": "10000",
    # By default Spark ignores late-arriving files that are over a week older than the newest file.
    "maxFileAge": "36500d",
}

STAGE_QUOTES = Table("stage_quotes", STAGE.columns)
QUOTE_LINES = Table(
    "quote_lines", {"file_id": "bigint", "line_no": "bigint", "line": "string"}
)
QUOTE_BATCHES = Table("quote_batches", BATCH_COLUMNS)
STORED_COMPANIES = Table("stored_companies", COMPANIES.columns)
STORED_CLASSES = Table("stored_classes", CLASSES.columns)
REFRESH_RUNS = Table("refresh_runs", {"run_id": "bigint", "run_date": "date"})
ARCHIVES = Table(
    "archives",
    {
        "feed_id": "bigint",
        "archive_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
)
YEARLY_ARCHIVES = Table("yearly_archives", ARCHIVES.columns)
DAILY_ARCHIVES = Table("daily_archives", ARCHIVES.columns)


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def stream_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream existing and new Parquet files at `path` using the table's schema."""
    # The file source accepts a directory or a glob, but not a single file. A glob can match either.
    pattern = escape_glob(path.rstrip("/")) + "{}"
    return spark.readStream.schema(table.ddl).options(**STREAM_OPTIONS).parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table)
