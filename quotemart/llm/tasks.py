"""Helpers for running NumPy code over batches of texts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_RESULTS_PER_BATCH = 256

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held in memory across the JVM and Python, and Spark's default is 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def map_bytes(
    func: Callable[[Iterable[bytes]], Iterator],
    input_col: Column | str,
    result_ddl: str,
) -> Column:
    """Apply `func` to each partition of a string or binary column. It must yield one result per value.

    Strings are passed as UTF-8 bytes, so invalid encoding cannot fail the transfer. Nulls are passed as empty bytes.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = func(value.as_py() or b"" for batch in batches for value in batch)
        while result_batch := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.array(result_batch, arrow_type)

    column = col(input_col) if isinstance(input_col, str) else input_col
    return arrow_udf(apply, result_type)(column.cast("binary"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each token n-gram, in order. The high bits are the best mixed."""
    count = max(len(tokens) - n + 1, 0)
    hashes = np.full(count, n, np.uint64) * _MIX_1
    for offset in range(n):
        hashes += tokens[offset : offset + count]
        hashes *= _GOLDEN
    return hashes


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
