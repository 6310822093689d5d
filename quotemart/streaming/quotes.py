"""Streaming aggregates of staged quotes.

Late quotes are never dropped, so there are no watermarks, and state is kept in warehouse tables
rather than in the state store. Each micro-batch is appended as a partial aggregate, so write volume
scales with the incoming data. Partial aggregates are merged on read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    lit,
    min_by,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotemart.analytics.volumes import trading_total_aggs
from quotemart.functions.numbers import exact_sum, exact_total
from quotemart.functions.predicates import all_not_null
from quotemart.operators.picking import (
    get_first_per_key,
    last_per_key,
    get_top_k_per_group,
)
from quotemart.plans.dimensions import has_dimension_keys
from quotemart.plans.staging import read_since_offset, set_consumer_offset
from quotemart.schema import (
    CLOSE,
    COMPANY,
    DATE,
    DIMENSION_KEYS,
    HIGH,
    ID,
    MARKET,
    STAGE,
    TICKER,
    TRADES,
    VOLUME,
    Table,
    get_stage_column_types,
)
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.dataset import STREAM_OPTIONS
from quotemart.sources.files import escape_glob
from quotemart.sources.warehouse import (
    Transaction,
    Warehouse,
    year_partition_column,
    collect_partition_years,
)
from quotemart.streaming.sink import start_stream, write_to_warehouse

MAX_GAP_DAYS = 7
# Beyond this many partial aggregates, listing their folders would cost more than compacting them.
MAX_PARTIAL_AGGREGATES = 256

_TOTAL_TYPE = "decimal(38,0)"
_LIVE_RESULTS_CONSUMER = "live_results"

DAILY_TOTALS = Table(
    "daily_totals",
    get_stage_column_types(DATE, MARKET)
    | {
        "n_quotes": "bigint",
        "total_trades": _TOTAL_TYPE,
        "total_volume": _TOTAL_TYPE,
        "highest_price": "decimal(13,2)",
    },
    key=(DATE, MARKET),
)
QUOTE_BOARD = Table(
    "quote_board",
    get_stage_column_types(TICKER, DATE, ID, MARKET, COMPANY, CLOSE, VOLUME),
    (TICKER,),
)
TICKER_YEAR_VOLUMES = Table(
    "ticker_years",
    {
        TICKER: "string",
        "year_start": "date",
        "total_volume": _TOTAL_TYPE,
        "first_id": "bigint",
        COMPANY: "string",
    },
    key=(TICKER, "year_start"),
    by_year_of="year_start",
)
VOLUME_LEADERS = Table(
    "volume_leaders",
    {
        "year": "int",
        TICKER: "string",
        COMPANY: "string",
        "total_volume": _TOTAL_TYPE,
        "ranking": "int",
    },
    key=("year", TICKER),
)
TRADING_PERIODS = Table(
    "trading_spells",
    {
        TICKER: "string",
        "first_date": "date",
        "last_date": "date",
        "n_quotes": "bigint",
        "total_volume": _TOTAL_TYPE,
    },
    key=(TICKER, "first_date"),
    by_year_of="last_date",
)


@dataclass(frozen=True)
class IncrementalAggregate:
    """A result stored as partial aggregates: `summarise` computes one from quotes, and `fold` merges them."""

    table: Table
    summarise: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]

    def read(
        self, snapshot: Transaction, years: Collection[int] | None = None
    ) -> DataFrame:
        parts = snapshot.read(self.table, years)
        return (
            self.table.conform(self.fold(parts))
            if self._tally(snapshot)[0] > 1
            else parts
        )

    def add(self, transaction: Transaction, quotes: DataFrame) -> None:
        """Append a partial aggregate. Compacting whenever the table doubles keeps the amortized cost per row constant."""
        n_parts, n_rows, n_compacted_rows = self._tally(transaction)
        n_rows += transaction.append(self.table, self.summarise(quotes))
        self._note(transaction, n_parts + 1, n_rows, n_compacted_rows or n_rows)
        if 0 < 2 * n_compacted_rows < n_rows or n_parts >= MAX_PARTIAL_AGGREGATES:
            n_rows = transaction.replace(self.table, self.read(transaction))
            self._note(transaction, 1, n_rows, n_rows)

    def clear(self, transaction: Transaction) -> None:
        transaction.clear(self.table)
        self._note(transaction, 0, 0, 0)

    def _marks(self) -> list[str]:
        return [
            f"{self.table.name}.{counter}"
            for counter in ("parts", "rows", "rows_when_folded")
        ]

    def _tally(self, transaction: Transaction) -> list[int]:
        return [transaction.marks.get(key, 0) for key in self._marks()]

    def _note(self, transaction: Transaction, *counts: int) -> None:
        transaction.marks.update(zip(self._marks(), counts))


def _aggregate_daily_totals(quotes: DataFrame) -> DataFrame:
    dated_quotes = quotes.filter(all_not_null(DATE))
    return dated_quotes.groupBy(DATE, MARKET).agg(
        *trading_total_aggs(), F.max(HIGH).alias("highest_price")
    )


def _merge_daily_totals(parts: DataFrame) -> DataFrame:
    sum_aggs = (
        F.sum(name).alias(name) for name in ("n_quotes", "total_trades", "total_volume")
    )
    return parts.groupBy(DATE, MARKET).agg(
        *sum_aggs, F.max("highest_price").alias("highest_price")
    )


def _get_latest_priced_quotes(quotes: DataFrame) -> DataFrame:
    priced_quotes = (
        quotes.filter(all_not_null(TICKER, DATE))
        .filter(f"{CLOSE} > 0")
        .select(*QUOTE_BOARD.columns)
    )
    return last_per_key(priced_quotes, [TICKER], [DATE, ID])


def _aggregate_ticker_year_volumes(quotes: DataFrame) -> DataFrame:
    """Sum the volume of dated fact rows per ticker and year. Any row may supply the ticker's first company name."""
    fact_volume = when(
        has_dimension_keys() & all_not_null(DATE), coalesce(VOLUME, lit(0))
    )
    quotes_with_ticker = quotes.filter(all_not_null(TICKER)).withColumn(
        "counted", fact_volume
    )
    return quotes_with_ticker.groupBy(
        TICKER, trunc(DATE, "year").alias("year_start")
    ).agg(
        exact_sum("counted").alias("total_volume"),
        F.min(ID).alias("first_id"),
        min_by(COMPANY, ID).alias(COMPANY),
    )


def _merge_ticker_year_volumes(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*TICKER_YEAR_VOLUMES.key).agg(
        F.sum("total_volume").alias("total_volume"),
        F.min("first_id").alias("first_id"),
        min_by(COMPANY, "first_id").alias(COMPANY),
    )


def build_partial_trading_periods(
    quotes: DataFrame, max_pause_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Build one trading period per ticker and date bucket. No gap within a bucket can exceed `max_pause_days`."""
    date_bucket = floor(unix_date(DATE) / (max_pause_days + 1))
    dated_quotes = quotes.filter(all_not_null(TICKER, DATE))
    periods = dated_quotes.groupBy(TICKER, date_bucket).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        count("*").alias("n_quotes"),
        exact_total(VOLUME).alias("total_volume"),
    )
    return TRADING_PERIODS.conform(periods)


def merge_spells(spells: DataFrame, max_pause_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each ticker's trading periods that overlap or are at most `max_pause_days` apart."""
    ticker_window = Window.partitionBy(TICKER).orderBy("first_date", "last_date")
    previous_max_end = F.max("last_date").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        datediff("first_date", previous_max_end) <= max_pause_days
    ).eqNullSafe(True)
    return (
        spells.withColumn("opens_on", when(~is_continuation, col("first_date")))
        .withColumn("first_date", F.max("opens_on").over(ticker_window))
        .groupBy(TICKER, "first_date")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("n_quotes").alias("n_quotes"),
            F.sum("total_volume").alias("total_volume"),
        )
    )


DAILY_TOTALS_AGGREGATE = IncrementalAggregate(
    DAILY_TOTALS, _aggregate_daily_totals, _merge_daily_totals
)
QUOTE_BOARD_AGGREGATE = IncrementalAggregate(
    QUOTE_BOARD, _get_latest_priced_quotes, _get_latest_priced_quotes
)
TICKER_YEAR_VOLUMES_AGGREGATE = IncrementalAggregate(
    TICKER_YEAR_VOLUMES, _aggregate_ticker_year_volumes, _merge_ticker_year_volumes
)
TRADING_PERIODS_AGGREGATE = IncrementalAggregate(
    TRADING_PERIODS,
    lambda quotes: merge_spells(build_partial_trading_periods(quotes)),
    merge_spells,
)


def _update_volume_leaders(
    transaction: Transaction, quotes: DataFrame, k: int = 10
) -> None:
    """Re-rank only the years in `quotes`. Any leader's earliest company name may change, so refresh all names."""
    TICKER_YEAR_VOLUMES_AGGREGATE.add(transaction, quotes)
    years = collect_partition_years(quotes, STAGE)
    totals = TICKER_YEAR_VOLUMES_AGGREGATE.read(transaction, years).select(
        year_partition_column(TICKER_YEAR_VOLUMES).alias("year"), TICKER, "total_volume"
    )
    unaffected_leaders = (
        transaction.read(VOLUME_LEADERS).filter(~col("year").isin(years)).drop(COMPANY)
    )
    leaders = get_top_k_per_group(
        totals.dropna(), ["year"], [desc("total_volume")], k
    ).unionByName(unaffected_leaders)
    leaders_with_names = materialize(leaders).join(
        transaction.read(TICKER_YEAR_VOLUMES).select(TICKER, "first_id", COMPANY),
        TICKER,
    )
    transaction.replace(
        VOLUME_LEADERS,
        get_first_per_key(leaders_with_names, VOLUME_LEADERS.key, ["first_id"]),
    )


def track_daily_totals(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain quote count, trades, volume and highest price per date and market in `DAILY_TOTALS_AGGREGATE`."""
    projected = quotes.select(DATE, MARKET, TRADES, VOLUME, HIGH)
    return write_to_warehouse(
        projected, warehouse, DAILY_TOTALS.name, DAILY_TOTALS_AGGREGATE.add, every
    )


def track_latest_quotes(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest priced quote, by date and then id, in `QUOTE_BOARD_AGGREGATE`."""
    return write_to_warehouse(
        quotes.select(*QUOTE_BOARD.columns),
        warehouse,
        QUOTE_BOARD.name,
        QUOTE_BOARD_AGGREGATE.add,
        every,
    )


def track_volume_leaders(
    warehouse: Warehouse, quotes: DataFrame, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain each year's top `k` tickers by volume, including ties, in the `volume_leaders` table."""
    projected = quotes.select(ID, DATE, COMPANY, VOLUME, *DIMENSION_KEYS)
    return write_to_warehouse(
        projected,
        warehouse,
        VOLUME_LEADERS.name,
        partial(_update_volume_leaders, k=k),
        every,
    )


def track_trading_spells(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's continuous trading periods in `TRADING_PERIODS_AGGREGATE`.

    Spark's session windows need a watermark to emit, and would drop a late quote that bridges two periods.
    """
    return write_to_warehouse(
        quotes.select(TICKER, DATE, VOLUME),
        warehouse,
        TRADING_PERIODS.name,
        TRADING_PERIODS_AGGREGATE.add,
        every,
    )


def sync_live_results(transaction: Transaction) -> None:
    """Apply newly staged rows to all four results, or rebuild them if the staging table had non-append changes."""
    incoming = read_since_offset(transaction, _LIVE_RESULTS_CONSUMER)
    if incoming is None:
        for aggregate in (
            DAILY_TOTALS_AGGREGATE,
            QUOTE_BOARD_AGGREGATE,
            TICKER_YEAR_VOLUMES_AGGREGATE,
            TRADING_PERIODS_AGGREGATE,
        ):
            aggregate.clear(transaction)
        transaction.clear(VOLUME_LEADERS)
        incoming = transaction.read(STAGE)
    elif incoming.isEmpty():
        return
    updates = (
        DAILY_TOTALS_AGGREGATE.add,
        QUOTE_BOARD_AGGREGATE.add,
        _update_volume_leaders,
        TRADING_PERIODS_AGGREGATE.add,
    )
    run_concurrently(
        transaction.spark,
        *(partial(update, transaction, incoming) for update in updates),
    )
    set_consumer_offset(transaction, _LIVE_RESULTS_CONSUMER)


def start_live_results_stream(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps all four results in sync with the warehouse's staging table.

    The stream reads the commit log, since the staging folder also contains uncommitted and rewritten
    files. The last processed id is committed with the results, so each staged row counts exactly once.
    """

    def process_commits(commits: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as transaction:
            sync_live_results(transaction)

    manifest_glob = f"{escape_glob(warehouse.versions.qualified())}/*.json"
    commits = warehouse.spark.readStream.options(**STREAM_OPTIONS).text(manifest_glob)
    return start_stream(
        commits, warehouse, _LIVE_RESULTS_CONSUMER, process_commits, every
    )


def read_live_results(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Read the daily totals, quote board, volume leaders and trading periods from one snapshot."""
    snapshot = warehouse.begin()
    results = {
        aggregate.table: aggregate.read(snapshot)
        for aggregate in (
            DAILY_TOTALS_AGGREGATE,
            QUOTE_BOARD_AGGREGATE,
            TRADING_PERIODS_AGGREGATE,
        )
    }
    return results | {VOLUME_LEADERS: snapshot.read(VOLUME_LEADERS)}
