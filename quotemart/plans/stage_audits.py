"""Data quality checks for staged quotes and pending batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by

from quotemart.functions.numbers import exact_total
from quotemart.functions.predicates import first_matching_case
from quotemart.layout import QUOTE_FIELDS
from quotemart.operators.constraints import find_key_violations, find_orphan_keys
from quotemart.operators.joins import broadcast_daily
from quotemart.operators.picking import get_top_k_per_group
from quotemart.operators.sieve import flag_possible_matches
from quotemart.plans.dimensions import (
    Calendar,
    build_category_dimension,
    get_dimension_variants,
    build_market_dimension,
)
from quotemart.schema import (
    ASK,
    AVERAGE,
    BID,
    CATEGORY,
    CLASSES,
    CLOSE,
    COMPANIES,
    DATE,
    HIGH,
    ID,
    LOW,
    MARKET,
    OPEN,
    QUOTE_KEY,
    SHARE_CLASS,
    TERM,
    TICKER,
    VOLUME,
    Table,
)
from quotemart.scratch import materialize

# Conditions that flag inconsistent prices within a quote. A null price is not a violation.
PRICE_RULES = {
    "high_below_low": f"{HIGH} < {LOW}",
    "open_outside_range": f"{LOW} <= {HIGH} AND {OPEN} NOT BETWEEN {LOW} AND {HIGH}",
    "average_outside_range": f"{LOW} <= {HIGH} AND {AVERAGE} NOT BETWEEN {LOW} AND {HIGH}",
    "close_outside_range": f"{LOW} <= {HIGH} AND {CLOSE} NOT BETWEEN {LOW} AND {HIGH}",
    "close_not_positive": f"{CLOSE} <= 0",
    "crossed_offers": f"{BID} > {ASK} AND {ASK} > 0",
}


def union_staged_and_pending(stage: DataFrame, batches: DataFrame) -> DataFrame:
    """Union staged quotes with pending batches, keeping duplicates."""
    return stage.selectExpr(*QUOTE_FIELDS).union(batches.selectExpr(*QUOTE_FIELDS))


def find_quote_key_violations(stage: DataFrame, batches: DataFrame) -> DataFrame:
    """Find quote keys that would be null or duplicated once the batches are staged."""
    return find_key_violations(
        union_staged_and_pending(stage, batches), QUOTE_KEY, nullable=[TERM]
    )


def find_foreign_key_violations(
    stage: DataFrame,
    batches: DataFrame,
    companies: DataFrame,
    classes: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Find orphan foreign keys in staged and pending quotes. Category and market dimensions are built from `stage`."""
    dimensions = {
        TICKER: companies.select(TICKER),
        SHARE_CLASS: classes.select(SHARE_CLASS),
        DATE: calendar.days(stage.sparkSession),
        CATEGORY: build_category_dimension(stage),
        MARKET: build_market_dimension(stage),
    }
    return find_orphan_keys(union_staged_and_pending(stage, batches), dimensions)


def _find_conflicts(stage: DataFrame, dimension: Table) -> DataFrame:
    variants = get_dimension_variants(stage, dimension).selectExpr(
        f"{dimension.key[0]} AS key_value", "n_rows", "first_id"
    )
    totals = variants.groupBy("key_value").agg(
        count("*").alias("n_variants"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_id").alias("first_id"),
    )
    first_two_variants = (
        get_top_k_per_group(variants, ["key_value"], ["first_id"], 2)
        .groupBy("key_value")
        .agg(
            min_by("n_rows", "first_id").alias("n_winning"),
            F.max("first_id").alias("first_overruled_id"),
        )
    )
    return (
        totals.join(first_two_variants, "key_value")
        .filter("first_overruled_id > first_id")
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            "key_value",
            "n_variants",
            "n_rows",
            "n_rows - n_winning AS n_overruled",
            "first_overruled_id",
        )
    )


def find_dimension_conflicts(stage: DataFrame) -> DataFrame:
    """Find tickers and share classes with conflicting attributes, counting the rows that differ from the first."""
    return _find_conflicts(stage, COMPANIES).union(_find_conflicts(stage, CLASSES))


def _aggregate_key_hashes(hashed: DataFrame) -> DataFrame:
    """Return `first_id` per date and duplicated `key_hash`, grouping each date's unique hashes under null."""
    hash_counts = hashed.groupBy(DATE, "key_hash").agg(
        count("*").alias("n_rows"), F.min(ID).alias("first_id")
    )
    duplicate_hash = expr("IF(n_rows > 1, key_hash, NULL) AS key_hash")
    return hash_counts.groupBy(DATE, duplicate_hash).agg(
        F.min("first_id").alias("first_id")
    )


def audit_trade_date_loads(stage: DataFrame, calendar: Calendar) -> DataFrame:
    """Classify each weekday in `calendar` and each staged date as 'missing', 'repeated' or 'loaded'.

    `n_late` counts late-arriving rows, meaning those loaded after any row with a later trade date.

    Duplicates share a key, so a row with a unique key hash is a distinct quote and is counted
    map-side. Only potential duplicates are shuffled for comparison on all fields.
    """
    hashed = stage.filter(col(DATE).isNotNull()).withColumn(
        "key_hash", F.hash(*QUOTE_KEY)
    )
    first_ids = materialize(_aggregate_key_hashes(hashed))
    later_dates = Window.orderBy(desc(DATE)).rowsBetween(Window.unboundedPreceding, -1)
    late_thresholds = first_ids.groupBy(DATE).agg(
        F.min(F.min("first_id")).over(later_dates).alias("overtaken_at")
    )
    dedup_columns = (
        expr(f"IF(may_repeat, {field}, NULL) AS {field}")
        for field in QUOTE_FIELDS
        if field != DATE
    )
    quote_counts = (
        flag_possible_matches(
            hashed, first_ids.filter("key_hash IS NOT NULL"), "key_hash", "may_repeat"
        )
        .join(broadcast_daily(late_thresholds), DATE)
        .groupBy(DATE, "may_repeat", *dedup_columns)
        .agg(
            count("*").alias("n_rows"), expr(f"count_if({ID} > overtaken_at) AS n_late")
        )
    )
    daily_counts = quote_counts.groupBy(DATE).agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(IF(may_repeat, 1, n_rows)) AS n_distinct"),
        F.sum("n_late").alias("n_late"),
    )
    weekdays = (
        calendar.days(stage.sparkSession)
        .filter("weekday(date) < 5")
        .selectExpr(f"date AS {DATE}")
    )
    cases = {
        "missing": expr("n_rows = 0"),
        "repeated": expr("n_rows >= 2 * n_distinct"),
    }
    return (
        daily_counts.join(weekdays, DATE, "full")
        .fillna(0)
        .withColumn("status", first_matching_case(cases, "loaded"))
    )


def has_inconsistent_prices() -> Column:
    return expr(" OR ".join(f"({condition})" for condition in PRICE_RULES.values()))


def find_price_violations(stage: DataFrame) -> DataFrame:
    """Return one row per staged quote and violated price rule."""
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in PRICE_RULES.items()
    )
    invalid_quotes = stage.filter(has_inconsistent_prices())
    return invalid_quotes.selectExpr(
        ID, f"explode(array_compact(array({rule_exprs}))) AS rule", TICKER, DATE
    )


def reconcile_stage_with_fact(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """Return row counts and total volume for the staging and fact tables, per date and ticker."""
    staged = stage.selectExpr(
        DATE, TICKER, "true AS staged", f"{VOLUME} AS in_stage", "0L AS in_fact"
    )
    combined = staged.union(fact.selectExpr(DATE, TICKER, "false", "0L", VOLUME))
    return combined.groupBy(DATE, TICKER).agg(
        expr("count_if(staged) AS stage_rows"),
        expr("count_if(NOT staged) AS fact_rows"),
        exact_total("in_stage").alias("stage_volume"),
        exact_total("in_fact").alias("fact_volume"),
    )
