"""Remove headers and trailers from unzipped quote files, given as rows of `file_id`, `line_no` and `line`.

A file's first and last non-blank lines are treated as its header and trailer, regardless of content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from quotemart.scratch import materialize
from quotemart.sources.fixed_width import is_blank_line


def _exclude_lines(lines: DataFrame, *line_no_aggs: Column) -> DataFrame:
    """Drop blank lines and the lines selected by the `line_no_aggs` aggregates in each file.

    The excluded keys are materialized so that Spark knows whether it can broadcast them. If it cannot,
    including the line number in the join key prevents a very large file from causing skew.
    """
    non_blank_lines = lines.filter(~is_blank_line())
    excluded_keys = non_blank_lines.groupBy("file_id").agg(
        explode(array(*line_no_aggs)).alias("line_no")
    )
    return non_blank_lines.join(
        materialize(excluded_keys), ["file_id", "line_no"], "left_anti"
    )


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header."""
    return _exclude_lines(lines, F.min("line_no"))


def drop_trailer(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's trailer."""
    return _exclude_lines(lines, F.max("line_no"))


def drop_header_and_trailer(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header and trailer."""
    return _exclude_lines(lines, F.min("line_no"), F.max("line_no"))
