"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemart.sources.files import Folder

# Without this setting, shuffle files remain on disk until their query plan is garbage-collected.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "written_in_scope", default=None
)


@cache
def _get_temp_root() -> str:
    root = tempfile.mkdtemp(prefix="quotemart-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    `spark.checkpoint.dir` may be unset only in local mode, which falls back to a temporary
    directory that is deleted on process exit.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_temp_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**(parquet_options or {})).parquet(path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[list[Folder]]:
    """Track the tables that `materialize` writes in this context and delete them on exit.

    Can also decorate jobs that persist their results to the warehouse before returning.
    """
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.file_system.delete(folder.path, True)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete shuffle files after each step and, on return, scratch tables its result doesn't read."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as scratch_folders, _shuffle_cleanup(
            SparkSession.active()
        ):
            result_df = job(*args, **kwargs)
            input_folder_names = {
                file.split("/")[-2] for file in result_df.inputFiles()
            }
            referenced_folders = [
                folder
                for folder in scratch_folders
                if folder.path.getName() in input_folder_names
            ]
            scratch_folders[:] = [
                folder for folder in scratch_folders if folder not in referenced_folders
            ]
        if (outer_scope_folders := _scoped_scratch_folders.get()) is not None:
            outer_scope_folders.extend(referenced_folders)
        return result_df

    return wrapper
