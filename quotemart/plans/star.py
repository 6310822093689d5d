"""Write, validate and publish the star schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from quotemart.functions.predicates import any_longer_than, first_matching_case
from quotemart.layout import TEXT_FIELDS
from quotemart.operators.constraints import (
    count_keys,
    find_id_violations,
    find_key_violations,
    find_orphan_keys,
)
from quotemart.operators.joins import star_join
from quotemart.plans.batches import staged_then_waiting
from quotemart.plans.dimensions import (
    Calendar,
    KeyProfile,
    fact_rows,
    has_dimension_keys,
    build_fact_for_dimensions,
)
from quotemart.plans.staging import clear_consumer_offset, last_id, set_consumer_offset
from quotemart.schema import (
    CALENDAR,
    DATE,
    DIMENSION_KEYS,
    FACT,
    FOREIGN_KEYS,
    ID,
    MAX_TEXT_LENGTH,
    STAGE,
    STAR_TABLES,
    TICKER,
    Table,
)
from quotemart.scratch import scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Consumer name used to track the star schema's offset in the staging table.
STAR_CONSUMER = "star"

# Grouping sets for the fact table's foreign keys. All but ticker and date have low combined cardinality.
_KEY_GROUPING_SETS = (
    [TICKER],
    [DATE],
    [key for key in FOREIGN_KEYS if key not in (TICKER, DATE)],
)

# Violations found by the latest publish attempt. Empty if it succeeded.
STAR_VIOLATIONS = Table(
    "star_violations",
    dict.fromkeys(("table_name", "column_name", "problem", "value"), "string")
    | dict.fromkeys(("n_rows", "first_id"), "bigint"),
)
# Full rows excluded from the stored star schema, with the rejection reason.
QUARANTINE = Table("star_quarantine", {**STAGE.columns, "outcome": "string"}, key=(ID,))


@dataclass(frozen=True)
class StarBuildResult:
    """The six tables written by a star schema build, readable even if they were not `published`."""

    tables: Mapping[Table, DataFrame]
    published: bool


def reset_star(transaction: Transaction) -> None:
    """Truncate the six star schema tables and the quarantine table."""
    for table in (*STAR_TABLES, QUARANTINE):
        transaction.clear(table)


def write_star(
    transaction: Transaction, stage: DataFrame, calendar: Calendar
) -> KeyProfile:
    """Rewrite the six tables without validation, scanning `stage` once for facts and once for dimensions."""

    def write_dimensions() -> KeyProfile:
        profile = KeyProfile(stage)
        writes = (
            partial(transaction.append, *entry)
            for entry in profile.dimensions(calendar).items()
        )
        run_concurrently(transaction.spark, *writes)
        return profile

    reset_star(transaction)
    return run_concurrently(
        transaction.spark,
        write_dimensions,
        partial(transaction.append, FACT, fact_rows(stage)),
    )[0]


def _select_labelled_keys(table: Table, df: DataFrame) -> DataFrame:
    (key,) = table.key
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{key}' AS column_name",
        f"string(`{key}`) AS value",
    )


def _find_stage_violations(profile: KeyProfile, calendar: Calendar) -> DataFrame:
    """Find null dimension keys and out-of-range dates in staged rows, with the row count and first id of each."""
    dimension = col("table_name")
    outside_calendar = calendar.excludes()
    null_key = coalesce(
        *(
            when((dimension == FOREIGN_KEYS[key].name) & isnull(key), key)
            for key in DIMENSION_KEYS
        )
    )
    violations = profile.counts.filter(outside_calendar | null_key.isNotNull()).groupBy(
        when(outside_calendar, FACT.name).otherwise(dimension).alias("table_name"),
        when(outside_calendar, DATE).otherwise(null_key).alias("column_name"),
        when(outside_calendar, "outside_calendar")
        .otherwise("null_key")
        .alias("problem"),
        col(DATE).cast("string").alias("value"),
    )
    return violations.agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_id").alias("first_id")
    )


def find_violations(
    tables: Mapping[Table, DataFrame], profile: KeyProfile, calendar: Calendar
) -> DataFrame:
    """Find violations of the six primary and five foreign keys, plus staged null keys and out-of-range dates."""
    keys = reduce(
        DataFrame.union,
        (
            _select_labelled_keys(table, tables[table])
            for table in FOREIGN_KEYS.values()
        ),
    )
    # The staging check already reports dates outside the calendar, so don't also report them as orphans.
    facts = tables[FACT].withColumn(DATE, when(~calendar.excludes(), col(DATE)))
    counts = count_keys(facts, ID, _KEY_GROUPING_SETS)
    id_violations = find_id_violations(counts, ID, counted=True)
    orphans = find_orphan_keys(
        counts,
        {column: tables[table] for column, table in FOREIGN_KEYS.items()},
        counted=True,
    )
    violations = [
        find_key_violations(keys, keys.columns),
        id_violations.selectExpr(
            "*", f"'{FACT.name}' AS table_name", f"'{ID}' AS column_name"
        ),
        orphans.selectExpr("*", f"'{FACT.name}' AS table_name", "'orphan' AS problem"),
        _find_stage_violations(profile, calendar),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), violations)


@scratch_scope()
def publish_star(
    transaction: Transaction, stage: DataFrame, calendar: Calendar
) -> StarBuildResult:
    """Write a new star schema, validate the written tables, and roll them back if any check fails."""
    profile = write_star(transaction, stage, calendar)
    tables = {table: transaction.read(table) for table in STAR_TABLES}
    n_violations = transaction.replace(
        STAR_VIOLATIONS, find_violations(tables, profile, calendar)
    )
    if n_violations:
        transaction.revert((*STAR_TABLES, QUARANTINE))
        log.warning(
            "The old star stays: %d violations are in the table %s",
            n_violations,
            STAR_VIOLATIONS.name,
        )
    return StarBuildResult(tables, published=not n_violations)


def rebuild_star(warehouse: Warehouse, calendar: Calendar) -> StarBuildResult:
    """Rebuild the star schema from the full staging table, keeping the previous version if validation fails."""
    with warehouse.transaction() as transaction:
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: publish_star(transaction, transaction.read(STAGE), calendar),
            lambda: last_id(transaction),
        )
        if result.published:
            set_consumer_offset(transaction, STAR_CONSUMER)
        return result


@scratch_scope()
def rebuild_star_with_quarantine(
    warehouse: Warehouse, batches: DataFrame, calendar: Calendar
) -> StarBuildResult:
    """Rebuild the star schema from staged rows and pending batches, quarantining invalid rows.

    Batch ids continue the staging table's sequence, but that table is not modified. The resulting
    star schema contains unstaged rows, so it can be rebuilt but not updated incrementally.
    """
    rules = {
        "null_key": ~has_dimension_keys(),
        "outside_calendar": calendar.excludes(),
        "too_long": any_longer_than(MAX_TEXT_LENGTH, TEXT_FIELDS),
    }
    with warehouse.transaction() as transaction:
        classified = staged_then_waiting(transaction, batches).withColumn(
            "outcome", first_matching_case(rules, "loaded")
        )
        result = publish_star(
            transaction, classified.filter("outcome = 'loaded'"), calendar
        )
        if result.published:
            clear_consumer_offset(transaction, STAR_CONSUMER)
            transaction.append(QUARANTINE, classified.filter("outcome <> 'loaded'"))
        return result


def load_fact(warehouse: Warehouse, companies: DataFrame, classes: DataFrame) -> int:
    """Reload the fact table against the supplied dimensions and return the number of unmatched staged rows."""
    with warehouse.transaction() as transaction:
        clear_consumer_offset(transaction, STAR_CONSUMER)
        stage = transaction.read(STAGE)
        n_staged, n_loaded = run_concurrently(
            warehouse.spark,
            stage.count,
            lambda: transaction.replace(
                FACT, build_fact_for_dimensions(stage, companies, classes)
            ),
        )
    if n_staged > n_loaded:
        log.warning(
            "%d of %d staged rows found no dimension row", n_staged - n_loaded, n_staged
        )
    return n_staged - n_loaded


def join_dimensions(facts: DataFrame, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Enrich fact rows with attributes from the five dimensions in `tables`."""
    dimensions = {
        (column,): tables[dimension].withColumnRenamed(dimension.key[0], column)
        for column, dimension in FOREIGN_KEYS.items()
    }
    return star_join(facts, dimensions)
