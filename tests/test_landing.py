"""Tests for landing directories and memory-intensive archives. All files are synthetic."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq

from quotemart.plans.backfill import backfill
from quotemart.plans.intake import ARCHIVE_PROBLEMS
from quotemart.plans.manifests import get_yearly_archive_status
from quotemart.schema import STAGE
from quotemart.sources import unzip
from quotemart.sources.archives import archive_statuses
from quotemart.sources.dataset import ARCHIVES
from quotemart.sources.landing import open_landing
from quotemart.sources.warehouse import Warehouse
from tests.support.build import (
    make_archive,
    make_arrow_table,
    write_archives,
    make_archive_row,
    assign_ids,
    make_quote,
    make_zip,
)
from tests.support.compare import assert_same_rows, settings, collect_tuples

NAME = "COTAHIST_A2023.ZIP"
YEARS = range(2023, 2024)


def test_landing_directory_with_empty_and_nested_files_matches_landing_table(
    spark, tmp_path
):
    archives = [
        make_archive(2023, make_quote("A"), feed=1),
        make_archive(2023, make_quote("B"), feed=2),
        make_archive_row(NAME, b"", feed=3),
    ]
    pq.write_table(make_arrow_table(ARCHIVES, archives), tmp_path / "landed.parquet")
    for archive in archives:
        nested_dir = tmp_path / "landed here" / f"feed_id={archive['feed_id']}" / "2023"
        nested_dir.mkdir(parents=True)
        (nested_dir / NAME).write_bytes(archive["content"])

    for location in ("landed here", "landed.parquet"):
        landing = open_landing(spark, f"{tmp_path}/{location}")
        warehouse = Warehouse(spark, f"{tmp_path}/of {location}")
        sizes = collect_tuples(
            get_yearly_archive_status(landing, YEARS), "feed_id", "available", "n_bytes"
        )
        assert sizes == [
            (archive["feed_id"], True, len(archive["content"])) for archive in archives
        ]
        backfill(warehouse, landing, YEARS)
        assert_same_rows(
            warehouse.read(STAGE), assign_ids([make_quote("A"), make_quote("B")])
        )
        assert collect_tuples(warehouse.read(ARCHIVE_PROBLEMS)) == [
            (3, NAME, "corrupt")
        ]


def test_flags_oversized_files_and_duplicate_names(spark, landing):
    write_archives(
        landing.location,
        make_archive(2023, make_quote()),
        make_archive_row(NAME, bytes(2_000), feed=2),
        make_archive(2023, feed=3),
    )
    write_archives(f"{landing.location}/again", make_archive(2023, make_quote()))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        statuses = collect_tuples(
            archive_statuses(landing.archives()), "feed_id", "status"
        )
    assert statuses == [(1, "repeated_name"), (2, "too_large"), (3, "sound")]


def test_extracts_very_long_lines_in_bounded_memory():
    text = b" " * 50_000_000 + b"\r\n" + b" " * 25_000_000 + b"x" + b" " * 25_000_000
    row = {
        "feed_id": [1],
        "archive_name": ["A.ZIP"],
        "member": ["A.TXT"],
        "content": [make_zip({"A.TXT": text})],
    }
    tracemalloc.start()
    (blocks,) = unzip._extract_partition(
        [pa.record_batch(row)], "utf-8", unzip.BLOCK_BYTES, needed_chars=245
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        blocks["lines"].to_pylist() == [[" " * 245 + "x "]] and peak_bytes < 20_000_000
    )
