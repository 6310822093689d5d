"""Parse landed archives into typed quotes with sequential ids.

Each archive is loaded all-or-nothing, and ids must follow file order without gaps. Both require a
full pass over the records before any can be written, so a load has three steps:

1. Decompress each archive once into a scratch table with one row per block of lines.
2. Validate the records and count them per block and trade date.
3. Select what to load from that small summary table, compute each block's first id from a running
   total, and parse the selected blocks.

Spark splits the scratch table like any Parquet file, so after the first step a large archive is
distributed across tasks without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    when,
)

from quotemart.functions.dates import parse_compact_date
from quotemart.layout import RECORD_LENGTH
from quotemart.operators.numbering import NumberedRows, assign_number_ranges
from quotemart.schema import DATE, ID
from quotemart.scratch import frees_scratch, materialize
from quotemart.sources.fixed_width import is_valid_record, parse_records, raw_field_sql
from quotemart.sources.unzip import BLOCK_BYTES, extract_blocks

ARCHIVE_KEY = ("feed_id", "archive_name")
_BLOCK_KEY = (*ARCHIVE_KEY, "first_line")

# Keep row groups small: a row may hold a megabyte, and Parquet files split only at row group boundaries.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}

# A block's lines, excluding the file header and trailer.
_RECORDS_SQL = """
    slice(lines, 1 + int(first_line = 0), greatest(size(lines) - int(first_line = 0) - int(is_last), 0))
"""


def _extract_record_blocks(
    archives: DataFrame, encoding: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    blocks = extract_blocks(archives, encoding, block_bytes, needed_chars=RECORD_LENGTH)
    return materialize(
        blocks.selectExpr(*_BLOCK_KEY, "problem", f"{_RECORDS_SQL} AS records"),
        _SMALL_ROW_GROUP_OPTIONS,
    )


def _count_records(blocks: DataFrame, *group_columns: Column | str) -> DataFrame:
    records = blocks.selectExpr(
        *_BLOCK_KEY, "problem", "posexplode_outer(records) AS (position, line)"
    )
    return records.groupBy(*group_columns, "problem").agg(
        count("line").alias("n_records"),
        count_if(col("line").isNotNull() & ~is_valid_record()).alias("n_bad_records"),
        expr("count_if(first_line = 0 AND coalesce(position, 0) = 0) AS n_files"),
    )


def _build_status_column(
    n_files: Column, problem: Column, n_bad_records: Column
) -> Column:
    duplicate_status = when(n_files > 1, "repeated_name")
    invalid_status = when(n_bad_records > 0, "bad_record")
    return coalesce(duplicate_status, problem, invalid_status, lit("sound")).alias(
        "status"
    )


@frees_scratch
def archive_statuses(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Return each archive's `status` and, if its member is readable, `n_records` and `n_bad_records`."""
    is_readable = F.max("problem").isNull()
    return materialize(
        _count_records(_extract_record_blocks(archives, encoding), *ARCHIVE_KEY)
        .groupBy(*ARCHIVE_KEY)
        .agg(
            _build_status_column(
                F.sum("n_files"), F.max("problem"), F.sum("n_bad_records")
            ),
            when(is_readable, F.sum("n_records")).alias("n_records"),
            when(is_readable, F.sum("n_bad_records")).alias("n_bad_records"),
        )
    )


def find_unreadable_archives(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Return the archives whose member cannot be read, with the reason as `status`."""
    blocks = extract_blocks(archives, encoding, needed_chars=0)
    return blocks.filter("problem IS NOT NULL").selectExpr(
        *ARCHIVE_KEY, "problem AS status"
    )


def read_member_lines(
    archives: DataFrame, encoding: str = "utf-8", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the non-blank lines of readable archives, numbered from 0, including the header and trailer."""
    blocks = extract_blocks(archives, encoding, block_bytes)
    last_line_sql = "IF(is_last, first_line + size(lines) - 1, -1) AS last_line"
    return (
        blocks.selectExpr(*_BLOCK_KEY, last_line_sql, "lines")
        .selectExpr(*_BLOCK_KEY, "last_line", "posexplode(lines) AS (position, line)")
        .selectExpr(
            *ARCHIVE_KEY,
            "first_line + position AS line_no",
            "line_no = last_line AS is_last",
            "line",
        )
    )


class InspectedArchives:
    """Archives whose records have been validated and counted.

    Jobs that load whole archives can disable `by_date` to keep the summary table small for yearly
    archives. The rows returned by `parcels` then have a null date.
    """

    def __init__(
        self,
        archives: DataFrame,
        encoding: str = "utf-8",
        by_date: bool = True,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._blocks = _extract_record_blocks(archives, encoding, block_bytes)
        date_text = expr(raw_field_sql(DATE)) if by_date else lit("")
        counts = _count_records(self._blocks, *_BLOCK_KEY, date_text.alias("date_text"))
        aggregates = (F.sum("n_files"), F.max("problem"), F.sum("n_bad_records"))
        status = _build_status_column(
            *(agg.over(Window.partitionBy(*ARCHIVE_KEY)) for agg in aggregates)
        )
        self._census = materialize(
            counts.select(*_BLOCK_KEY, "date_text", "n_records", status)
        )

    def statuses(self) -> DataFrame:
        """Return one row per archive with its `status`."""
        return self._census.select(*ARCHIVE_KEY, "status").distinct()

    def parcels(self) -> DataFrame:
        """Return the load units: one row per block and trade date of each valid archive, with `n_records`.

        Filter or join these rows as needed, then pass them to `numbered_quotes`.
        """
        load_units = self._census.filter("status = 'sound' AND n_records > 0").drop(
            "status"
        )
        return load_units.withColumn(DATE, parse_compact_date("date_text"))

    def quotes(self) -> DataFrame:
        """Return the typed records of all valid archives."""
        blocks = self._blocks_of(self.parcels().select(*_BLOCK_KEY).distinct())
        return parse_records(blocks.selectExpr("explode(records) AS line"))

    def numbered_quotes(
        self, load_units: DataFrame, order_by: Sequence[str] = ()
    ) -> NumberedRows:
        """Parse the records in `load_units` and assign ids from 1, ordered by `order_by`, feed and file position.

        A load unit that appears with multiple `order_by` values is loaded once per value.
        """
        load_order = [*order_by, *_BLOCK_KEY]
        block_counts = load_units.groupBy(*load_order).agg(
            F.sum("n_records").alias("n_records"),
            collect_list("date_text").alias("dates"),
        )
        id_ranges, n_rows = assign_number_ranges(
            block_counts, load_order, "n_records", "first_id"
        )
        selected_sql = f"""
            IF(size(records) = n_records,
               records,
               filter(records, line -> array_contains(dates, {raw_field_sql(DATE)})))
        """
        records = self._blocks_of(id_ranges).selectExpr(
            "first_id", f"posexplode({selected_sql}) AS (position, line)"
        )
        return NumberedRows(
            parse_records(records.selectExpr(f"first_id + position AS {ID}", "line")),
            n_rows,
        )

    def _blocks_of(self, block_keys: DataFrame) -> DataFrame:
        return self._blocks.join(block_keys, list(_BLOCK_KEY))
