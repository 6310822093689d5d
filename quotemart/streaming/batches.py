"""Streaming jobs over parsed batches, which may be redelivered or arrive out of order.

A duplicate can arrive at any time, so no watermark could safely evict state. These jobs compare
incoming rows with the stored tables instead of keeping a second copy of them as streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quotemart.functions.predicates import first_matching_case
from quotemart.layout import QUOTE_FIELDS
from quotemart.operators.joins import lookup, star_join, null_safe_anti_join
from quotemart.plans.dimensions import (
    Calendar,
    build_dimension_from_batches,
    has_dimension_keys,
)
from quotemart.schema import (
    BATCH_COLUMNS,
    BATCH_ORDER,
    CLASSES,
    COMPANIES,
    COMPANY,
    DATE,
    QUOTE_COLUMNS,
    SHARE_CLASS,
    TICKER,
    Table,
)
from quotemart.scratch import materialize
from quotemart.session import run_concurrently
from quotemart.sources.merge import upsert
from quotemart.sources.warehouse import Transaction, Warehouse, collect_partition_years
from quotemart.streaming.sink import write_to_warehouse

# The company dimension plus each ticker's source batch row, which is null if it was not loaded from a batch.
COMPANIES_WITH_LINEAGE = COMPANIES.with_columns(batch_id="bigint", row_no="bigint")
DISTINCT_QUOTES = Table(
    "distinct_quotes", QUOTE_COLUMNS, key=QUOTE_FIELDS, by_year_of=DATE
)
ACCEPTED_QUOTES = Table(
    "accepted_quotes", {**BATCH_COLUMNS, "registered_name": "string"}, key=BATCH_ORDER
)
REJECTED_QUOTES = Table(
    "refused_quotes", {**BATCH_COLUMNS, "outcome": "string"}, key=BATCH_ORDER
)


def _find_new_rows(
    incoming: DataFrame, existing: DataFrame, prefilter_column: str
) -> DataFrame:
    """Return the distinct incoming rows that have no match in `existing`, joining on all of its columns.

    To keep the anti join small, `existing` is first filtered to the `prefilter_column` values in `incoming`.
    """
    prefilter_hash = xxhash64(prefilter_column).alias("_narrowing")
    incoming_hashes = materialize(incoming.select(prefilter_hash).distinct())
    candidates = lookup(
        existing.select("*", prefilter_hash),
        incoming_hashes,
        ["_narrowing"],
        "left_semi",
    )
    return null_safe_anti_join(incoming.distinct(), candidates, existing.columns)


def complete_companies(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add each new ticker to the company dimension, using the company name from its earliest batch row.

    New tickers are appended. The dimension is rewritten only when an earlier row arrives late and
    corrects a name. Rows loaded by other means have no batch lineage and are never updated.
    """

    def upsert_companies(transaction: Transaction, incoming: DataFrame) -> None:
        batch_position = struct(*BATCH_ORDER)
        existing = transaction.read(COMPANIES_WITH_LINEAGE).select(
            TICKER, batch_position.alias("stored")
        )
        is_earlier = col("stored.batch_id").isNotNull() & (
            batch_position < col("stored")
        )
        candidates = build_dimension_from_batches(incoming, COMPANIES).join(
            existing, TICKER, "left"
        )
        changes = materialize(candidates.filter(isnull("stored") | is_earlier))
        if changes.filter(is_earlier).isEmpty():
            transaction.append(COMPANIES_WITH_LINEAGE, changes)
        else:
            upsert(transaction, COMPANIES_WITH_LINEAGE, changes)

    company_rows = batches.select(*COMPANIES_WITH_LINEAGE.columns)
    return write_to_warehouse(
        company_rows, warehouse, "company_dimension", upsert_companies, every
    )


def deduplicate_quotes(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct quote to `distinct_quotes` exactly once, however late its duplicates arrive."""

    def append_new_quotes(transaction: Transaction, incoming: DataFrame) -> None:
        existing = transaction.read(
            DISTINCT_QUOTES, collect_partition_years(incoming, DISTINCT_QUOTES)
        )
        transaction.append(DISTINCT_QUOTES, _find_new_rows(incoming, existing, DATE))

    return write_to_warehouse(
        batches.select(*QUOTE_FIELDS),
        warehouse,
        "distinct_quotes",
        append_new_quotes,
        every,
    )


def validate_foreign_keys(
    quotes: DataFrame, companies: DataFrame, classes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Validate each quote against the dimensions, adding its `outcome` and its ticker's `registered_name`."""
    dimensions = {
        COMPANIES.key: companies.selectExpr(
            TICKER, f"{COMPANY} AS registered_name", "true AS known_ticker"
        ),
        CLASSES.key: classes.selectExpr(SHARE_CLASS, "true AS known_class"),
    }
    rejection_rules = {
        "null_key": ~has_dimension_keys(),
        "outside_calendar": calendar.excludes(),
        "unknown_ticker": isnull("known_ticker"),
        "unknown_class": isnull("known_class"),
    }
    outcome = first_matching_case(rejection_rules, "accepted").alias("outcome")
    return star_join(quotes, dimensions).select(
        *quotes.columns, "registered_name", outcome
    )


def validate_keys(
    warehouse: Warehouse,
    batches: DataFrame,
    calendar: Calendar,
    every: str | None = None,
) -> StreamingQuery:
    """Check each batch row against the stored dimensions and route it once to `accepted_quotes` or `refused_quotes`."""

    def route_batch(transaction: Transaction, incoming: DataFrame) -> None:
        accepted_keys = transaction.read(ACCEPTED_QUOTES).select(*BATCH_ORDER)
        rejected_keys = transaction.read(REJECTED_QUOTES).select(*BATCH_ORDER)
        # Predicate pushdown skips files outside the incoming batch id range.
        in_range = col("batch_id").between(
            *incoming.agg(F.min("batch_id"), F.max("batch_id")).first()
        )
        new_rows = _find_new_rows(
            incoming, accepted_keys.union(rejected_keys).filter(in_range), "batch_id"
        )
        validated = materialize(
            validate_foreign_keys(
                new_rows,
                transaction.read(COMPANIES),
                transaction.read(CLASSES),
                calendar,
            )
        )
        run_concurrently(
            incoming.sparkSession,
            lambda: transaction.append(
                ACCEPTED_QUOTES, validated.filter("outcome = 'accepted'")
            ),
            lambda: transaction.append(
                REJECTED_QUOTES, validated.filter("outcome <> 'accepted'")
            ),
        )

    return write_to_warehouse(batches, warehouse, "key_validation", route_batch, every)


def routed_quotes(warehouse: Warehouse) -> DataFrame:
    """Return all rows routed by `validate_keys`, with the registered company name for accepted rows."""
    snapshot = warehouse.begin()
    id_columns = (*BATCH_ORDER, TICKER, DATE)
    accepted = snapshot.read(ACCEPTED_QUOTES).selectExpr(
        *id_columns, "'accepted' AS outcome", f"registered_name AS {COMPANY}"
    )
    return accepted.union(
        snapshot.read(REJECTED_QUOTES).selectExpr(*id_columns, "outcome", "NULL")
    )
