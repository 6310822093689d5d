"""A directory of Parquet tables with atomic multi-table commits.

Overwriting plain Parquet deletes the old rows before the new ones exist, and is not atomic across
the six tables of a star schema. Instead, Spark writes every change to a new folder, and a versioned
JSON manifest then lists the folders that make up each table. A job that fails before writing the
manifest has no visible effect. Earlier versions stay readable until their folders are deleted.

A warehouse supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from quotemart.schema import Table
from quotemart.sources.files import Folder

YEAR_COLUMN = "trade_year"
# Sentinel partition for rows with a null date. It is outside the range of valid years.
NULL_YEAR_PARTITION = -(2**31) + 1


def year_partition_column(table: Table) -> Column:
    """Return the expression that computes a row's year partition in `table`."""
    return expr(f"coalesce(year({table.by_year_of}), {NULL_YEAR_PARTITION})")


def collect_partition_years(df: DataFrame, table: Table) -> list[int] | None:
    """Collect the distinct year partitions in `df`, or return None if `table` is not partitioned."""
    if table.by_year_of is None:
        return None
    return [
        year for (year,) in df.select(year_partition_column(table)).distinct().collect()
    ]


class Warehouse:
    """A set of versioned Parquet tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Folder(spark, f"{self.root}/_versions")
        self._own_folders: set[str] = set()

    def latest_version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self.versions.contains(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self.versions.contains(f"{n}.json"),
        )

    def begin(self, version: int | None = None) -> Transaction:
        """Begin a transaction on the latest version, or open an earlier version for reading."""
        return Transaction(self, self.latest_version() if version is None else version)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it unless the block raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def read(self, table: Table) -> DataFrame:
        return self.begin().read(table)

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register `tables` as temp views under their own names, all from one consistent snapshot."""
        snapshot = self.begin()
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the table folders not referenced by the latest `keep_versions` versions, without deleting them.

        A running job's uncommitted folders also look unused, so call this only when no writer is active.
        """
        retained_versions = range(self.latest_version() + 1)[-keep_versions:]
        referenced = {
            "/".join(folder.split("/")[:2])
            for version in retained_versions
            for folder in self.begin(version).folders()
        }
        all_folders = Folder(self.spark, self.root).matches("[!_]*/" + "[0-9a-f]" * 32)
        return sorted(
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        )

    def new_folder(self, table: Table) -> str:
        """Allocate a unique folder path, relative to the root, for one write to the table."""
        folder = f"{table.name}/{uuid4().hex}"
        self._own_folders.add(f"{self.root}/{folder}")
        return folder

    def free_own_folders(self) -> None:
        """Delete the folders written by this instance that the latest version does not reference.

        Folders from earlier runs are not deleted. Call this only when no writer is active.
        """
        for location in self._own_folders.intersection(self.unused_folders()):
            folder = Folder(self.spark, location)
            folder.file_system.delete(folder.path, True)


class Transaction:
    """A warehouse snapshot plus pending changes, visible only to this transaction until `commit`.

    `marks` holds small metadata values that are committed with the tables, such as the last assigned id.
    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, version: int):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.version = version
        manifest = (
            json.loads(warehouse.versions.read_text(f"{version}.json"))
            if version
            else {}
        )
        # Maps table name -> folder -> partition year (None if the folder may contain any year).
        self._folders: dict[str, dict[str, int | None]] = manifest.get("folders", {})
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._committed = self._describe()

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._folders

    def folders(self) -> list[str]:
        """List the folders of all tables. Paths are relative to the root, except for attached folders."""
        return [folder for folders in self._folders.values() for folder in folders]

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given years. A table that was never written reads as empty."""
        folders = self._folders.get(table.name, {})
        if years is None:
            return self._scan(table, folders)
        matching_folders = [
            folder for folder, year in folders.items() if year is None or year in years
        ]
        return self._scan(table, matching_folders).filter(
            year_partition_column(table).isin(list(years))
        )

    def read_written_after(self, table: Table, version: int) -> DataFrame:
        """Read the rows in the folders added to the table after `version`."""
        previous_folders = self._warehouse.begin(version)._folders.get(table.name, {})
        return self._scan(
            table,
            [
                folder
                for folder in self._folders.get(table.name, {})
                if folder not in previous_folders
            ],
        )

    def is_attached(self, table: Table) -> bool:
        """Return whether the table references files outside the warehouse."""
        return any(":/" in folder for folder in self._folders.get(table.name, {}))

    def attach(self, table: Table, path: str) -> None:
        """Point the table at existing Parquet files without copying or modifying them."""
        self._folders[table.name] = {Folder(self.spark, path).qualified(): None}

    def drop(self, table: Table) -> None:
        self._folders.pop(table.name, None)

    def clear(self, table: Table, years: Collection[int] | None = None) -> None:
        """Truncate the table or the given year partitions, creating the table if it does not exist."""
        folders = {} if years is None else self._folders.get(table.name, {})
        self._folders[table.name] = {
            folder: year
            for folder, year in folders.items()
            if year not in (None, *years)
        }
        if unpartitioned := [
            folder for folder, year in folders.items() if year is None
        ]:
            self.append(
                table,
                self._scan(table, unpartitioned).filter(
                    ~year_partition_column(table).isin(list(years))
                ),
            )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append `df`, matching columns by name, and return the number of rows written."""
        observation = Observation()
        new_folders = self._write(
            table, table.conform(df).observe(observation, count("*").alias("n_rows"))
        )
        n_rows = observation.get["n_rows"]
        self._folders[table.name] = self._folders.get(table.name, {}) | (
            new_folders if n_rows else {}
        )
        return n_rows

    def replace(
        self, table: Table, df: DataFrame, years: Collection[int] | None = None
    ) -> int:
        """Overwrite the table or the given year partitions with `df`, which may derive from the table itself."""
        self.clear(table, years)
        return self.append(table, df)

    def revert(self, tables: Iterable[Table]) -> None:
        """Roll back the uncommitted changes to `tables`."""
        committed_folders = json.loads(self._committed)["folders"]
        for table in tables:
            self.drop(table)
            if table.name in committed_folders:
                self._folders[table.name] = committed_folders[table.name]

    def commit(self) -> None:
        """Commit the pending changes. Raises FileExistsError if another writer committed first."""
        if (manifest_json := self._describe()) != self._committed:
            self._warehouse.versions.create_text(
                f"{self.version + 1}.json", manifest_json
            )
            self.version += 1
            self._committed = manifest_json

    def _describe(self) -> str:
        return json.dumps(
            {"folders": self._folders, "marks": self.marks}, indent=1, sort_keys=True
        )

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [
            folder if ":/" in folder else f"{self._warehouse.root}/{folder}"
            for folder in folders
        ]
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _write(self, table: Table, df: DataFrame) -> dict[str, int | None]:
        folder = self._warehouse.new_folder(table)
        path = f"{self._warehouse.root}/{folder}"
        if table.by_year_of is None:
            df.write.parquet(path)
            return {folder: None}
        df.withColumn(YEAR_COLUMN, year_partition_column(table)).write.partitionBy(
            YEAR_COLUMN
        ).parquet(path)
        partitions = Folder(self.spark, path).matches(f"{YEAR_COLUMN}=*")
        return {
            f"{folder}/{partition}": int(partition.split("=")[1])
            for partition in partitions
        }
