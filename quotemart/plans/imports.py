"""Import an externally populated staging table, preserving its IDs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from quotemart.layout import TEXT_FIELDS
from quotemart.plans.batches import overlong_values
from quotemart.plans.staging import import_stage
from quotemart.schema import ID, MAX_TEXT_LENGTH, STAGE, Table
from quotemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Length violations that caused the latest import to be rejected. Empty if it was accepted.
OVERLONG_VALUES = Table(
    "overlong_values",
    {ID: "bigint", "column_name": "string", "length": "int"},
    key=(ID, "column_name"),
)


def validate_and_import_stage(warehouse: Warehouse, quotes: DataFrame) -> bool:
    """Overwrite the staging table with `quotes` and their IDs, unless a text value exceeds the length limit.

    Returns whether the import was accepted. Columns are matched by name, and a missing column raises
    an error. Later loads continue the imported ID sequence.
    """
    quotes = STAGE.conform(quotes)
    with warehouse.transaction() as transaction:
        if n_overlong := transaction.replace(
            OVERLONG_VALUES, overlong_values(quotes, ID)
        ):
            log.warning(
                "Import refused: %d texts are too long; see the table %s",
                n_overlong,
                OVERLONG_VALUES.name,
            )
        else:
            import_stage(transaction, quotes)
    return not n_overlong


def profile_text_lengths(quotes: DataFrame) -> DataFrame:
    """Compute each text column's `max_length`, length violation count and first violating ID in one pass."""

    def build_length_stats(column: str) -> Column:
        is_too_long = length(column) > MAX_TEXT_LENGTH
        return struct(
            lit(column).alias("column_name"),
            F.max(length(column)).alias("max_length"),
            count_if(is_too_long).alias("n_too_long"),
            F.min(when(is_too_long, col(ID))).alias("first_id"),
        )

    return quotes.agg(
        array(*map(build_length_stats, TEXT_FIELDS)).alias("columns")
    ).select(inline("columns"))
