"""Streaming jobs, each run until it has processed the entire dataset."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemart.plans.dimensions import Calendar
from quotemart.plans.end_to_end import load_and_update_live_results
from quotemart.plans.staging import last_id
from quotemart.queries import inputs
from quotemart.schema import CLOSE, COMPANY, DATE, ID, MARKET, STAGE, TICKER, VOLUME
from quotemart.sources.dataset import QUOTE_BATCHES, STAGE_QUOTES, stream_table
from quotemart.streaming import archives, batches, quotes


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily archives into the staging table and return the appended rows."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        previous_max_id = last_id(transaction)
    archives.ingest_archives(
        warehouse, inputs.open_daily_landing(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(STAGE).filter(col(ID) > previous_max_id)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed quotes into totals per trading session and market."""
    warehouse = inputs.create_empty_warehouse(spark)
    quotes.track_daily_totals(
        warehouse, stream_table(spark, data_dir, STAGE_QUOTES)
    ).awaitTermination()
    return quotes.DAILY_TOTALS_AGGREGATE.read(warehouse.begin())


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest closing price for each ticker in the stream."""
    warehouse = inputs.create_empty_warehouse(spark)
    quotes.track_latest_quotes(
        warehouse, stream_table(spark, data_dir, STAGE_QUOTES)
    ).awaitTermination()
    return quotes.QUOTE_BOARD_AGGREGATE.read(warehouse.begin())


def stream_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by volume for each year in the stream."""
    warehouse = inputs.create_empty_warehouse(spark)
    quotes.track_volume_leaders(
        warehouse, stream_table(spark, data_dir, STAGE_QUOTES)
    ).awaitTermination()
    return warehouse.read(quotes.VOLUME_LEADERS)


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous trading periods for each ticker in the stream."""
    warehouse = inputs.create_empty_warehouse(spark)
    quotes.track_trading_spells(
        warehouse, stream_table(spark, data_dir, STAGE_QUOTES)
    ).awaitTermination()
    return quotes.TRADING_PERIODS_AGGREGATE.read(warehouse.begin())


def stream_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that incoming batches insert into the manually maintained company dimension."""
    warehouse = inputs.create_dimension_warehouse(spark, data_dir)
    batches.complete_companies(
        warehouse, stream_table(spark, data_dir, QUOTE_BATCHES)
    ).awaitTermination()
    return warehouse.read(batches.COMPANIES_WITH_LINEAGE).filter("batch_id IS NOT NULL")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes across incoming batches."""
    warehouse = inputs.create_empty_warehouse(spark)
    batches.deduplicate_quotes(
        warehouse, stream_table(spark, data_dir, QUOTE_BATCHES)
    ).awaitTermination()
    return warehouse.read(batches.DISTINCT_QUOTES)


def stream_key_validation(
    spark: SparkSession, data_dir: str, last_day: date = inputs.LAST_RUN_DAY
) -> DataFrame:
    """Validate each incoming batch row against the manually maintained dimensions and report any failure reason."""
    warehouse = inputs.create_dimension_warehouse(spark, data_dir)
    stream_df = stream_table(spark, data_dir, QUOTE_BATCHES)
    batches.validate_keys(warehouse, stream_df, Calendar(last_day)).awaitTermination()
    return batches.routed_quotes(warehouse)


def arrival_to_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged quotes through all nightly runs and union totals, latest quotes, top tickers and trading periods."""
    warehouse = inputs.create_staged_warehouse(spark, data_dir)
    load_and_update_live_results(
        warehouse,
        inputs.open_daily_landing(spark, data_dir),
        inputs.read_runs(spark, data_dir),
    )
    query_names = {
        quotes.DAILY_TOTALS: "stream_daily_totals",
        quotes.QUOTE_BOARD: "stream_latest_quote",
        quotes.VOLUME_LEADERS: "stream_volume_leaders",
        quotes.TRADING_PERIODS: "stream_trading_spells",
    }
    result_dfs = (
        df.withColumn("result", lit(query_names[table]))
        for table, df in quotes.read_live_results(warehouse).items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    ).select(
        *(
            "result",
            DATE,
            MARKET,
            TICKER,
            "year",
            "first_date",
            "last_date",
            COMPANY,
            "ranking",
        ),
        *("n_quotes", "total_trades", "total_volume", "highest_price", CLOSE, VOLUME),
    )
