"""Landing zones for archives: a directory of ZIP files, or a Parquet table with one row per file."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_extract,
    substring_index,
)

from quotemart.sources.dataset import ARCHIVES, STREAM_OPTIONS, stream_parquet
from quotemart.sources.files import get_modification_time_millis

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILE_SCHEMA = pa.schema({"path": pa.string(), "millis": pa.int64()})


@dataclass(frozen=True)
class Landing(ABC):
    """A landing zone that exposes files as rows of `feed_id`, `archive_name`, `landed_at` and `content`."""

    spark: SparkSession
    location: str
    encoding: str = "utf-8"

    @abstractmethod
    def archives(self, names: Collection[str] | None = None) -> DataFrame:
        """Return the landed files, optionally filtered by `names`. Content is read only if selected."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of landed files."""

    def listing(self) -> DataFrame:
        """List all landed files, with `n_bytes` instead of `content`."""
        return (
            self.archives()
            .withColumn("n_bytes", length("content").cast("bigint"))
            .drop("content")
        )

    def feeds(self) -> DataFrame:
        """Return the distinct ids of feeds with at least one landed file."""
        return self.listing().select("feed_id").distinct()


class LandingTable(Landing):
    """Archives stored in a Parquet table, which scales to millions of small files."""

    def archives(self, names: Collection[str] | None = None) -> DataFrame:
        files = self.spark.read.schema(ARCHIVES.ddl).parquet(self.location)
        return (
            files
            if names is None
            else files.filter(col("archive_name").isin(list(names)))
        )

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.location, ARCHIVES)


class LandingFolder(Landing):
    """Archives stored as files at any depth under `<location>/feed_id=<n>/`. Other files default to feed 0.

    Files that exceed Spark's binary file size limit (2 GB) have null content.
    """

    def archives(self, names: Collection[str] | None = None) -> DataFrame:
        files = self._scan(names)
        oversized_files = files.filter(~self._fits()).drop("content")
        empty_files = self._empty_files(files).withColumn("content", lit(b""))
        all_files = (
            files.filter(self._fits())
            .union(empty_files)
            .unionByName(oversized_files, allowMissingColumns=True)
        )
        return self._as_archives(all_files, "content")

    def listing(self) -> DataFrame:
        files = self._scan()
        return self._as_archives(
            files.drop("content").union(self._empty_files(files)),
            expr("length AS n_bytes"),
        )

    def stream(self) -> DataFrame:
        """Stream landed files, skipping empty and oversized ones. Each path is read once, even if overwritten."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
        files = reader.options(recursiveFileLookup="true", **STREAM_OPTIONS).load(
            self.location
        )
        return self._as_archives(files.filter(self._fits()), "content")

    def _scan(self, names: Collection[str] | None = None) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        if names is not None:
            # A filter on the path column would be applied only after every file had been read.
            reader = reader.option("pathGlobFilter", "{" + ",".join(names) + "}")
        return reader.load(self.location)

    def _fits(self) -> Column:
        return col("length") <= int(
            self.spark.conf.get("spark.sql.sources.binaryFile.maxLength")
        )

    def _empty_files(self, files: DataFrame) -> DataFrame:
        """Return zero-byte files, which Spark lists but does not scan. The listing is already on the driver."""
        scanned_paths = {
            urlsplit(uri).path
            for uri in files.select("_metadata.file_path").toArrow()[0].to_pylist()
        }
        empty_uris = [
            uri for uri in files.inputFiles() if urlsplit(uri).path not in scanned_paths
        ]
        modification_times = [
            get_modification_time_millis(self.spark, uri) for uri in empty_uris
        ]
        empty_files = self.spark.createDataFrame(
            pa.table([empty_uris, modification_times], schema=_EMPTY_FILE_SCHEMA)
        )
        return empty_files.selectExpr(
            "path", "timestamp_millis(millis) AS modificationTime", "0L AS length"
        )

    @staticmethod
    def _as_archives(files: DataFrame, payload: Column | str) -> DataFrame:
        feed_id = regexp_extract("path", "^.*/feed_id=([0-9]+)/", 1).try_cast("bigint")
        return files.select(
            coalesce(feed_id, lit(0)).alias("feed_id"),
            substring_index("path", "/", -1).alias("archive_name"),
            col("modificationTime").alias("landed_at"),
            payload,
        )


def open_landing(
    spark: SparkSession, location: str, encoding: str = "utf-8"
) -> Landing:
    """Return a `LandingTable` if `location` ends in `.parquet`, otherwise a `LandingFolder`."""
    landing_class = (
        LandingTable if location.rstrip("/").endswith(".parquet") else LandingFolder
    )
    return landing_class(spark, location, encoding)
