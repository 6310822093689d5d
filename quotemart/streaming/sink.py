"""An exactly-once streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemart.scratch import scratch_scope
from quotemart.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that checkpoints inside the warehouse, so that both are kept, moved or deleted together.

    With a trigger interval in `every`, such as "5 minutes", the stream keeps running. Otherwise it
    processes the available data and stops, and the next run resumes from the checkpoint.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()


def write_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `batch_handler` in its own transaction.

    Spark replays any micro-batch it did not record as complete. To keep writes idempotent, the batch
    id is committed with its changes, and batches that were already committed are skipped.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as transaction:
            if batch_id > transaction.marks.get(last_batch_key, -1):
                batch_handler(transaction, batch_df)
                transaction.marks[last_batch_key] = batch_id

    return start_stream(stream, warehouse, name, commit_batch, every)
