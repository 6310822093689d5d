"""Manage the staging table, which stores every quote as loaded, with ids assigned in load order.

Most writes are appends. Any other change starts a new generation. Downstream consumers, such as
the star schema, commit the generation and last id they have processed. This offset determines
whether they can update incrementally or need a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemart.operators.numbering import NumberedRows
from quotemart.schema import DATE, ID, STAGE, Table
from quotemart.sources.warehouse import Transaction, collect_partition_years

# Trade dates staged from each daily archive, and whether a later reload has `replaced` them.
LOADED_ARCHIVES = Table(
    "loaded_archives",
    {
        "feed_id": "bigint",
        "archive_name": "string",
        DATE: "date",
        "replaced": "boolean",
    },
    key=("feed_id", "archive_name", DATE, "replaced"),
)
# Dates that the archive stream skips because another load staged them. Checking the staging table
# directly would wrongly skip one feed's late archive once another feed had delivered that date.
PRELOADED_DATES = Table("preloaded_dates", {DATE: "date"}, key=(DATE,))

_LAST_ID_KEY = "stage.last_id"
_GENERATION_KEY = "stage.generation"
_RELOAD_COUNT_KEY = "stage.refills"


def _increment_counters(transaction: Transaction, *keys: str) -> None:
    for key in keys:
        transaction.marks[key] = transaction.marks.get(key, 0) + 1


def _reset_load_state(transaction: Transaction) -> None:
    _increment_counters(transaction, _GENERATION_KEY, _RELOAD_COUNT_KEY)
    transaction.marks.pop(_LAST_ID_KEY, None)
    transaction.drop(LOADED_ARCHIVES)
    transaction.drop(PRELOADED_DATES)


def get_reload_count(transaction: Transaction) -> int:
    """Return the number of full or single-year reloads, which discard rows staged from daily archives."""
    return transaction.marks.get(_RELOAD_COUNT_KEY, 0)


def register_external_stage(transaction: Transaction, path: str) -> None:
    """Register trusted Parquet files of quotes with ids as the staging table, without copying them."""
    _reset_load_state(transaction)
    transaction.attach(STAGE, path)


def import_stage(transaction: Transaction, quotes: DataFrame) -> None:
    """Initialize the staging table from a copy of trusted quotes with ids, partitioned by year."""
    _reset_load_state(transaction)
    transaction.replace(STAGE, quotes)


def materialize_external_stage(transaction: Transaction) -> None:
    """Copy an external staging table into yearly warehouse partitions, recording its last id to avoid a later scan."""
    observation = Observation()
    transaction.replace(
        STAGE, transaction.read(STAGE).observe(observation, F.max(ID).alias("last_id"))
    )
    transaction.marks.setdefault(_LAST_ID_KEY, observation.get["last_id"] or 0)


def reset_stage(transaction: Transaction) -> None:
    """Truncate the staging table and restart ids at 1."""
    _reset_load_state(transaction)
    transaction.clear(STAGE)
    transaction.marks[_LAST_ID_KEY] = 0


def last_id(transaction: Transaction) -> int:
    """Return the highest staging id assigned so far, or 0 if none. The value is cached after the first scan."""
    if _LAST_ID_KEY not in transaction.marks:
        transaction.marks[_LAST_ID_KEY] = (
            transaction.read(STAGE).agg(F.max(ID)).first()[0] or 0
        )
    return transaction.marks[_LAST_ID_KEY]


def append_quotes(transaction: Transaction, quotes: NumberedRows) -> None:
    """Append quotes numbered from 1, offsetting their ids to continue the staging table's sequence."""
    if not quotes.count:
        return
    previous_id = last_id(transaction)
    n_written = transaction.append(
        STAGE, quotes.rows.withColumn(ID, col(ID) + previous_id)
    )
    if n_written != quotes.count:
        raise RuntimeError(
            f"The input changed during the load: {n_written} quotes, not {quotes.count}"
        )
    transaction.marks[_LAST_ID_KEY] = previous_id + quotes.count


def retain_stage_rows(
    transaction: Transaction, retained_rows: DataFrame, table: Table = STAGE
) -> None:
    """Overwrite the staging table with a subset of its rows. Ids of deleted rows are never reused."""
    last_id(transaction)
    _increment_counters(transaction, _GENERATION_KEY)
    transaction.replace(table, retained_rows)


def overwrite_year_partition(
    transaction: Transaction, year: int, quotes: NumberedRows
) -> None:
    """Overwrite a year partition of the staging table with quotes numbered from 1, assigning them new ids."""
    last_id(transaction)
    _increment_counters(transaction, _GENERATION_KEY, _RELOAD_COUNT_KEY)
    transaction.clear(STAGE, [year])
    append_quotes(transaction, quotes)

    in_year = F.year(DATE).eqNullSafe(year)
    if transaction.has(LOADED_ARCHIVES):
        loaded = transaction.read(LOADED_ARCHIVES)
        transaction.replace(
            LOADED_ARCHIVES,
            loaded.withColumn("replaced", col("replaced") | in_year).distinct(),
        )
    if transaction.has(PRELOADED_DATES):
        reloaded_dates = transaction.read(STAGE, [year]).select(DATE).distinct()
        transaction.replace(
            PRELOADED_DATES,
            transaction.read(PRELOADED_DATES).filter(~in_year).union(reloaded_dates),
        )


def get_staged_dates(
    transaction: Transaction, incoming: DataFrame | None = None
) -> DataFrame:
    """Return distinct staged trade dates, including null. If `incoming` is given, prune partitions to its years."""
    return (
        transaction.read(
            STAGE,
            None if incoming is None else collect_partition_years(incoming, STAGE),
        )
        .select(DATE)
        .distinct()
    )


def set_consumer_offset(
    transaction: Transaction, consumer: str, through_id: int | None = None
) -> None:
    """Record that `consumer` has processed this transaction's staged rows through `through_id` (default: last id)."""
    transaction.marks |= {
        f"{consumer}.generation": transaction.marks.get(_GENERATION_KEY, 0),
        f"{consumer}.last_id": (
            last_id(transaction) if through_id is None else through_id
        ),
        f"{consumer}.version": transaction.version,
    }


def clear_consumer_offset(transaction: Transaction, consumer: str) -> None:
    """Invalidate the offset for `consumer`, so that its next update requires a full rebuild."""
    transaction.marks.pop(f"{consumer}.generation", None)


def read_since_offset(transaction: Transaction, consumer: str) -> DataFrame | None:
    """Return staged rows after the consumer's offset, scanning only newer folders, or None if it needs a rebuild."""
    metadata = transaction.marks
    if metadata.get(f"{consumer}.generation") != metadata.get(_GENERATION_KEY, 0):
        return None
    recent_rows = transaction.read_written_after(STAGE, metadata[f"{consumer}.version"])
    return recent_rows.filter(col(ID) > metadata[f"{consumer}.last_id"])
