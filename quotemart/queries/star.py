"""Queries that build and maintain the star schema and its dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemart.operators.joins import lookup, star_join
from quotemart.plans import batches, dimensions, incremental, publishing, star, versions
from quotemart.plans.dimensions import Calendar
from quotemart.queries import inputs
from quotemart.schema import (
    CLASSES,
    COMPANIES,
    COMPANY,
    DATE,
    DIMENSION_KEYS,
    DISTRIBUTION,
    FACT,
    ID,
    ISIN,
    SHARE_CLASS,
    TICKER,
    VOLUME,
    Table,
)
from quotemart.sources.merge import insert_new


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with one row per day from 2018 through the last nightly run."""
    return dimensions.build_calendar_through_last_run(inputs.read_runs(spark, data_dir))


def dim_tipo_mercado(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market dimension from the staged market types and their labels."""
    return dimensions.build_market_dimension(inputs.read_stage(spark, data_dir))


def dim_cod_bdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the staged bulletin categories and their labels."""
    return dimensions.build_category_dimension(inputs.read_stage(spark, data_dir))


def dim_empresas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension using each staged ticker's first company name."""
    return dimensions.build_company_dimension(inputs.read_stage(spark, data_dir))


def dim_papeis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the share class dimension using each staged class's first distribution number and ISIN."""
    return dimensions.build_class_dimension(inputs.read_stage(spark, data_dir))


def fato_pregao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the staged quotes."""
    return dimensions.fact_rows(inputs.read_stage(spark, data_dir))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's company name history with validity intervals."""
    return versions.build_company_name_history(inputs.read_stage(spark, data_dir))


def star_rebuild(
    spark: SparkSession, data_dir: str, last_day: date = inputs.END_OF_STAGED_YEAR
) -> DataFrame:
    """Rebuild the star schema and return its fact rows with dimension attributes and a `published` flag."""
    build = star.rebuild_star(
        inputs.create_staged_warehouse(spark, data_dir), Calendar(last_day)
    )
    attribute_cols = (
        "desc_cod_bdi",
        "desc_tipo_mercado",
        COMPANY,
        DISTRIBUTION,
        ISIN,
        "year",
        "quarter",
    )
    keys_df = build.tables[FACT].select(ID, *DIMENSION_KEYS, DATE)
    published_col = lit(build.published).alias("published")
    return star.join_dimensions(keys_df, build.tables).select(
        *keys_df.columns, *attribute_cols, published_col
    )


def star_rebuild_with_quarantine(
    spark: SparkSession, data_dir: str, last_day: date = inputs.LAST_RUN_DAY
) -> DataFrame:
    """Rebuild the star schema, quarantining invalid rows, and return each staged or pending quote's outcome."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    star.rebuild_star_with_quarantine(
        warehouse, inputs.read_batches(spark, data_dir), Calendar(last_day)
    )
    snapshot = warehouse.begin()
    loaded_df = lookup(
        snapshot.read(FACT).select(ID, TICKER, DATE), snapshot.read(COMPANIES), [TICKER]
    )
    quarantined_df = snapshot.read(star.QUARANTINE).selectExpr(
        ID, TICKER, DATE, "outcome", "NULL"
    )
    return loaded_df.selectExpr(ID, TICKER, DATE, "'loaded' AS outcome", COMPANY).union(
        quarantined_df
    )


def _flag_new_keys(
    after: DataFrame, before: DataFrame, dimension: Table, flag_col: str
) -> DataFrame:
    existing_keys_df = before.select(*dimension.key, lit(False).alias(flag_col))
    return after.join(existing_keys_df, list(dimension.key), "left").fillna(
        {flag_col: True}
    )


def star_incremental_update(
    spark: SparkSession, data_dir: str, after: date = inputs.LAST_STAGED_DAY
) -> DataFrame:
    """Incrementally load newer daily archives and return the inserted fact rows with dimension attributes."""
    warehouse = inputs.create_imported_warehouse(spark, data_dir)
    incremental.sync_star(warehouse, Calendar(after))
    initial_snapshot = warehouse.begin()
    inserted_df = incremental.update_star(
        warehouse, inputs.open_daily_landing(spark, data_dir), after
    )

    fact_cols = (ID, DATE, TICKER, SHARE_CLASS, VOLUME)
    companies_df = _flag_new_keys(
        warehouse.read(COMPANIES),
        initial_snapshot.read(COMPANIES),
        COMPANIES,
        "new_ticker",
    )
    dimensions_by_key = {
        COMPANIES.key: companies_df,
        CLASSES.key: warehouse.read(CLASSES),
    }
    return star_join(inserted_df.select(*fact_cols), dimensions_by_key).select(
        *fact_cols, COMPANY, ISIN, "new_ticker"
    )


def fact_load_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with the staged quotes that match the manually maintained dimensions."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    star.load_fact(
        warehouse,
        inputs.stored_companies(spark, data_dir),
        inputs.stored_classes(spark, data_dir),
    )
    return warehouse.read(FACT)


def _merge_into_stored(
    spark: SparkSession, data_dir: str, dimension: Table, offered: DataFrame
) -> DataFrame:
    with inputs.create_dimension_warehouse(
        spark, data_dir
    ).transaction() as transaction:
        existing_df = transaction.read(dimension)
        insert_new(transaction, dimension, offered)
        return _flag_new_keys(
            transaction.read(dimension), existing_df, dimension, "inserted"
        )


def companies_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained company dimension with new staged tickers added and flagged `inserted`."""
    return _merge_into_stored(
        spark, data_dir, COMPANIES, inputs.read_companies(spark, data_dir)
    )


def classes_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained share class dimension with new batch classes added and flagged `inserted`."""
    candidates_df = dimensions.build_dimension_from_batches(
        inputs.read_batches(spark, data_dir), CLASSES
    )
    return _merge_into_stored(spark, data_dir, CLASSES, candidates_df)


def star_violations(
    spark: SparkSession, data_dir: str, last_day: date = inputs.END_OF_STAGED_YEAR
) -> DataFrame:
    """Return the violations that block publishing the star schema after the pending batches are staged."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    batches.append_batches(warehouse, inputs.read_batches(spark, data_dir))
    star.rebuild_star(warehouse, Calendar(last_day))
    return warehouse.read(star.STAR_VIOLATIONS)


def publish_named_tables(
    spark: SparkSession, data_dir: str, last_day: date = inputs.END_OF_STAGED_YEAR
) -> DataFrame:
    """Summarize the published views from a new Spark session after a rebuild, an append and a second rebuild."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    publishing.publish_views(warehouse)
    star.rebuild_star(warehouse, Calendar(last_day))
    batches.append_batches(warehouse, inputs.read_batches(spark, data_dir))
    star.rebuild_star(warehouse, Calendar(last_day))
    reader_session = spark.newSession()
    publishing.register_published_views(reader_session, warehouse.root)
    return publishing.summarize_published_tables(reader_session)
