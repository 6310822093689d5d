"""Build the five dimension tables and the fact table from staged quotes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from quotemart.functions.codes import category_label, market_label
from quotemart.functions.dates import date_parts, explode_date_range
from quotemart.functions.predicates import all_not_null, first_matching_case
from quotemart.operators.joins import star_join
from quotemart.operators.picking import get_first_per_key
from quotemart.schema import (
    BATCH_ORDER,
    CALENDAR,
    CALENDAR_START,
    CATEGORIES,
    CATEGORY,
    CLASSES,
    COMPANIES,
    DATE,
    DIMENSION_KEYS,
    FACT,
    ID,
    MARKET,
    MARKETS,
    SHARE_CLASS,
    TICKER,
    Table,
)
from quotemart.scratch import materialize


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the star schema."""

    last_day: date
    first_day: date = CALENDAR_START

    def days(self, spark: SparkSession) -> DataFrame:
        one_row = spark.range(1, numPartitions=1)
        return build_calendar_rows(
            one_row.select(explode_date_range(self.first_day, self.last_day))
        )

    def excludes(self) -> Column:
        """Return a predicate that is true for trade dates outside the range and null for null dates."""
        return ~col(DATE).between(self.first_day, self.last_day)


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build calendar dimension rows from a single-column DataFrame of dates."""
    return dates.toDF("date").select("date", *date_parts("date"))


def build_calendar_through_last_run(
    runs: DataFrame, first_day: date = CALENDAR_START
) -> DataFrame:
    """Build the calendar dimension from `first_day` through the latest `run_date`."""
    last_day = runs.agg(F.max("run_date").alias("last_day"))
    return build_calendar_rows(
        last_day.select(explode_date_range(first_day, col("last_day")))
    )


def build_market_dimension(stage: DataFrame) -> DataFrame:
    """Return the distinct market types with their labels."""
    return (
        stage.select(MARKET)
        .dropna()
        .distinct()
        .withColumn("desc_tipo_mercado", market_label(MARKET))
    )


def build_category_dimension(stage: DataFrame) -> DataFrame:
    """Return the distinct bulletin categories with their labels."""
    return (
        stage.select(CATEGORY)
        .dropna()
        .distinct()
        .withColumn("desc_cod_bdi", category_label(CATEGORY))
    )


def get_dimension_variants(stage: DataFrame, dimension: Table) -> DataFrame:
    """Return the distinct attribute combinations for each dimension key, with their `n_rows` and `first_id`."""
    rows_with_keys = stage.filter(all_not_null(*dimension.key))
    return rows_with_keys.groupBy(*dimension.columns).agg(
        count("*").alias("n_rows"), F.min(ID).alias("first_id")
    )


def _select_first_variant(variants: DataFrame, dimension: Table) -> DataFrame:
    # Selecting strings requires a sort aggregate. Hash-aggregating to a few variants per key first keeps it small.
    return get_first_per_key(variants.drop("n_rows"), dimension.key, ["first_id"]).drop(
        "first_id"
    )


def build_company_dimension(stage: DataFrame) -> DataFrame:
    """Return each ticker with the company name from its first loaded row."""
    return _select_first_variant(get_dimension_variants(stage, COMPANIES), COMPANIES)


def build_class_dimension(stage: DataFrame) -> DataFrame:
    """Return each share class with the distribution number and ISIN from its first loaded row."""
    return _select_first_variant(get_dimension_variants(stage, CLASSES), CLASSES)


def build_dimension_from_batches(batches: DataFrame, dimension: Table) -> DataFrame:
    """Build a dimension from the first batch row per key, retaining the `BATCH_ORDER` columns."""
    rows_with_keys = batches.filter(all_not_null(*dimension.key)).select(
        *dimension.columns, *BATCH_ORDER
    )
    return get_first_per_key(rows_with_keys, dimension.key, BATCH_ORDER)


def has_dimension_keys() -> Column:
    return all_not_null(*DIMENSION_KEYS)


def fact_rows(stage: DataFrame) -> DataFrame:
    """Build the fact table. Dimensions built from the same staging data contain every key, so no join is needed."""
    return stage.filter(has_dimension_keys()).selectExpr(*FACT.columns)


def build_fact_for_dimensions(
    stage: DataFrame, companies: DataFrame, classes: DataFrame
) -> DataFrame:
    """Build the fact table from the quotes whose ticker and share class exist in the given dimensions."""
    dimension_keys = {
        COMPANIES.key: companies.select(TICKER),
        CLASSES.key: classes.select(SHARE_CLASS),
    }
    return FACT.conform(star_join(fact_rows(stage), dimension_keys, "left_semi"))


class KeyProfile:
    """Value counts for each dimension's columns and the trade date, computed in one scan of the staging table.

    `counts` holds all grouping sets. `table_name` identifies a row's dimension; other dimensions' columns are null.
    """

    _COLUMNS = {
        COMPANIES: list(COMPANIES.columns),
        CLASSES: list(CLASSES.columns),
        CATEGORIES: [CATEGORY],
        MARKETS: [MARKET],
        CALENDAR: [DATE],
    }

    def __init__(self, stage: DataFrame):
        grouping_sets = list(self._COLUMNS.values())
        table_conditions = {
            table.name: grouping(columns[0]) == 0
            for table, columns in self._COLUMNS.items()
        }
        counts = stage.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
            first_matching_case(table_conditions, "").alias("table_name"),
            count("*").alias("n_rows"),
            F.min(ID).alias("first_id"),
        )
        self.counts = materialize(counts)

    def variants(self, dimension: Table) -> DataFrame:
        """Return a dimension's distinct staged values, including null keys, with `n_rows` and `first_id`."""
        dimension_counts = self.counts.filter(col("table_name") == dimension.name)
        return dimension_counts.select(*self._COLUMNS[dimension], "n_rows", "first_id")

    def dimensions(self, calendar: Calendar) -> dict[Table, DataFrame]:
        """Build all five dimensions."""
        variants_by_table = {
            table: self.variants(table).dropna(subset=list(table.key))
            for table in (COMPANIES, CLASSES)
        }
        return {
            **{
                table: _select_first_variant(variants, table)
                for table, variants in variants_by_table.items()
            },
            CATEGORIES: build_category_dimension(self.variants(CATEGORIES)),
            MARKETS: build_market_dimension(self.variants(MARKETS)),
            CALENDAR: calendar.days(self.counts.sparkSession),
        }
