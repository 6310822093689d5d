"""Run a single query on a dataset directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemart.cli import output_result, build_output_parser
from quotemart.queries import analytics, audits, loads, reports, star, steps, streams
from quotemart.session import build_session


def discover_queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    for module in (reports, loads, star, audits, streams, analytics, steps):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield function


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quotemart.queries", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in discover_queries():
        query_parser = subparsers.add_parser(
            query.__name__, parents=[build_output_parser()], help=query.__doc__
        )
        query_parser.add_argument("data_dir", help="the folder of the input tables")
        query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    output_result(args.query(spark or build_session(), args.data_dir), args)


if __name__ == "__main__":
    main()
