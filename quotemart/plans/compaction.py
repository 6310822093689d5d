"""Compact the small files that daily appends create in the staging table."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from quotemart.functions.numbers import exact_total
from quotemart.schema import DATE, ID, STAGE, VOLUME
from quotemart.sources.warehouse import YEAR_COLUMN, Warehouse, year_partition_column

ROWS_PER_FILE = 250_000


def get_stage_partition_stats(stage: DataFrame) -> DataFrame:
    """Return the row count, ID range, total volume and file count per year of a persisted staging table."""
    grouped_by_file = stage.withColumn("file", input_file_name()).groupBy(
        year_partition_column(STAGE).alias(YEAR_COLUMN),
        F.year(DATE).alias("year"),
        "file",
    )
    return (
        grouped_by_file.agg(
            count("*").alias("n_rows"),
            F.min(ID).alias("first_id"),
            F.max(ID).alias("last_id"),
            exact_total(VOLUME).alias("total_volume"),
        )
        .groupBy(YEAR_COLUMN, "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            F.sum("total_volume").alias("total_volume"),
            count("*").alias("n_files"),
        )
    )


def compact_stage(
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact year partitions that have more files than their row count requires, optionally limited to `years`.

    The data is unchanged, so the star schema and live results stay valid. Files are range-partitioned by ID.
    """
    with warehouse.transaction() as transaction:
        partition_stats = (
            get_stage_partition_stats(transaction.read(STAGE, years))
            .select(YEAR_COLUMN, "n_rows", "n_files")
            .collect()
        )
        target_file_counts = {
            year: ceil(n_rows / rows_per_file) for year, n_rows, _ in partition_stats
        }
        years_to_compact = [
            year
            for year, _, n_files in partition_stats
            if n_files > target_file_counts[year]
        ]
        if years_to_compact:
            compacted = (
                transaction.read(STAGE, [year]).repartitionByRange(
                    target_file_counts[year], ID
                )
                for year in years_to_compact
            )
            transaction.replace(
                STAGE, reduce(DataFrame.union, compacted), years_to_compact
            )
