"""Quote deduplication, restatement upserts and company name history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from quotemart.functions.predicates import all_not_null
from quotemart.layout import QUOTE_FIELDS
from quotemart.operators.picking import last_per_key
from quotemart.plans.staging import retain_stage_rows
from quotemart.schema import (
    BATCH_COLUMNS,
    BATCH_ORDER,
    COMPANY,
    DATE,
    ID,
    MARKET,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    STAGE,
    TICKER,
    Table,
)
from quotemart.session import run_concurrently
from quotemart.sources.merge import insert_new
from quotemart.sources.warehouse import (
    NULL_YEAR_PARTITION,
    Warehouse,
    collect_partition_years,
)

DEDUPLICATED_STAGE = STAGE.with_columns(n_copies="bigint")
# `action` records the outcome of the most recent merge that included the quote.
CURRENT_QUOTES = Table(
    "current_quotes",
    {**QUOTE_COLUMNS, "action": "string"},
    key=QUOTE_KEY,
    by_year_of=DATE,
)
NULL_KEY_STAGED_QUOTES = Table("keyless_staged_quotes", STAGE.columns, key=(ID,))
NULL_KEY_BATCH_QUOTES = Table("keyless_batch_quotes", BATCH_COLUMNS, key=BATCH_ORDER)
# `current_quotes` during the initial load: it still holds null-key rows and their ids in the null-year partition.
_CURRENT_AND_NULL_KEY_QUOTES = replace(
    CURRENT_QUOTES.with_columns(**{ID: "bigint"}),
    by_year_of=f"IF({TICKER} IS NULL OR {MARKET} IS NULL, NULL, {DATE})",
)


def deduplicate_quotes(stage_df: DataFrame) -> DataFrame:
    """Return each distinct quote with its lowest id and its occurrence count."""
    return stage_df.groupBy(*QUOTE_FIELDS).agg(
        F.min(ID).alias(ID), count("*").alias("n_copies")
    )


def deduplicate_stage(warehouse: Warehouse) -> None:
    """Deduplicate the staging table on all 26 quote fields, keeping the row with the lowest id."""
    with warehouse.transaction() as transaction:
        retain_stage_rows(
            transaction, deduplicate_quotes(transaction.read(STAGE)), DEDUPLICATED_STAGE
        )


def initialize_current_quotes(warehouse: Warehouse) -> None:
    """Load the latest staged version of each quote into `current_quotes`, quarantining null-key rows.

    The staging table is scanned once. The write that partitions quotes by year also routes null-key
    rows to a single partition, which is moved to a separate table before the commit.
    """
    has_null_key = ~all_not_null(DATE, TICKER, MARKET)
    with warehouse.transaction() as transaction:
        # A unique id keeps each null-key row in its own group. File order is fixed, so ids are stable across retries.
        stage_df = transaction.read(STAGE).withColumn(
            "_keyless_no", when(has_null_key, monotonically_increasing_id())
        )
        latest_df = last_per_key(
            stage_df, [*QUOTE_KEY, "_keyless_no"], [ID]
        ).withColumns({ID: when(has_null_key, col(ID)), "action": lit("unchanged")})
        transaction.replace(_CURRENT_AND_NULL_KEY_QUOTES, latest_df)
        transaction.replace(
            NULL_KEY_STAGED_QUOTES,
            transaction.read(_CURRENT_AND_NULL_KEY_QUOTES, [NULL_YEAR_PARTITION]),
        )
        transaction.clear(CURRENT_QUOTES, [NULL_YEAR_PARTITION])


def _merge_quotes(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    quote_struct = f"struct({', '.join(QUOTE_FIELDS)})"
    join_condition = expr(
        " AND ".join(f"stored.{key} <=> sent.{key}" for key in QUOTE_KEY)
    )
    action_expr = """
        CASE WHEN sent IS NULL THEN action
             WHEN stored IS NULL THEN 'inserted'
             WHEN stored = sent THEN 'unchanged'
             ELSE 'updated' END
    """
    return (
        stored_df.selectExpr(f"{quote_struct} AS stored", "action")
        .join(updates_df.selectExpr(f"{quote_struct} AS sent"), join_condition, "full")
        .selectExpr("coalesce(sent, stored) AS quote", f"{action_expr} AS action")
        .select("quote.*", "action")
    )


def merge_restatements(warehouse: Warehouse, batches_df: DataFrame) -> None:
    """Upsert the latest batch row for each quote key into `current_quotes`.

    Only the affected year partitions are read and rewritten. Null-key rows are quarantined.
    """
    has_key = all_not_null(DATE, TICKER, MARKET)
    updates_df = last_per_key(batches_df.filter(has_key), QUOTE_KEY, BATCH_ORDER)
    years = collect_partition_years(batches_df.filter(has_key), CURRENT_QUOTES)
    with warehouse.transaction() as transaction:
        merged_df = _merge_quotes(transaction.read(CURRENT_QUOTES, years), updates_df)
        run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(CURRENT_QUOTES, merged_df, years),
            lambda: insert_new(
                transaction,
                NULL_KEY_BATCH_QUOTES,
                batches_df.filter(~has_key).distinct(),
            ),
        )


def build_company_name_history(stage_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's company name, with a session count per version.

    The last loaded row determines the name for each date. `valid_to` is exclusive, and null for the current name.
    """
    names_df = stage_df.select(TICKER, DATE, COMPANY, ID).dropna()
    ticker_window = Window.partitionBy(TICKER).orderBy(DATE)
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sessions_df = last_per_key(names_df, [TICKER, DATE], [ID]).withColumns(
        {
            "renamed": ~lag(COMPANY).over(ticker_window).eqNullSafe(col(COMPANY)),
            "n_before": row_number().over(ticker_window) - 1,
            "n_all": count("*").over(unbounded_window),
        }
    )
    return sessions_df.filter("renamed").select(
        TICKER,
        row_number().over(ticker_window).alias("version"),
        COMPANY,
        col(DATE).alias("valid_from"),
        lead(DATE).over(ticker_window).alias("valid_to"),
        (
            coalesce(lead("n_before").over(ticker_window), "n_all") - col("n_before")
        ).alias("sessions"),
    )
