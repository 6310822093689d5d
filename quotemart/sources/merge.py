"""Merge rows into a warehouse table by key, using null-safe equality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemart.operators.joins import null_safe_anti_join
from quotemart.schema import Table
from quotemart.scratch import materialize
from quotemart.sources.warehouse import Transaction, collect_partition_years


def insert_new(transaction: Transaction, table: Table, rows: DataFrame) -> int:
    """Insert rows with new keys and return the number inserted. Existing rows are left unchanged.

    `rows` must have unique keys.
    """
    return transaction.append(
        table, null_safe_anti_join(rows, transaction.read(table), table.key)
    )


def upsert(transaction: Transaction, table: Table, rows: DataFrame) -> None:
    """Insert `rows`, replacing existing rows with the same key.

    `rows` must have unique keys. If the table is partitioned by year, its date column must be part
    of the key, and only the affected partitions are rewritten.
    """
    if not transaction.has(table):
        transaction.append(table, rows)
        return
    rows = materialize(table.conform(rows))
    years = collect_partition_years(rows, table)
    unchanged_rows = null_safe_anti_join(
        transaction.read(table, years), rows, table.key
    )
    transaction.replace(table, unchanged_rows.unionByName(rows), years)
