"""Property tests for record parsing and archive extraction, using generated and deliberately corrupted input."""

import zipfile
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from quotemart.layout import QUOTE_LAYOUT, RECORD_LENGTH, Field, FieldType
from quotemart.sources.archives import (
    InspectedArchives,
    archive_statuses,
    read_member_lines,
)
from quotemart.sources.dataset import ARCHIVES, QUOTE_LINES
from quotemart.sources.fixed_width import (
    find_field_problems,
    is_valid_record,
    parse_records,
)
from tests.support import by_hand
from tests.support.build import (
    make_archive,
    make_df,
    make_archive_row,
    assign_ids,
    make_quote,
    make_quote_file,
    format_record,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_tuples

# Each example triggers several Spark jobs, so use few examples with many records each.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def make_lines_df(spark, lines):
    return make_df(
        spark,
        [{"file_id": 0, "line_no": n, "line": line} for n, line in enumerate(lines)],
        QUOTE_LINES,
    )


def make_field_strategy(field: Field):
    integers = st.integers(0, 10**field.width - 1)
    strategy = {
        FieldType.TEXT: st.text("AZaz09 ;'ÇÃ\U0001d518", max_size=field.width).map(
            lambda text: text.strip() or None
        ),
        FieldType.NUMBER: integers,
        FieldType.PRICE: integers.map(lambda cents: Decimal(cents) / 100),
        FieldType.WHOLE: integers.map(lambda cents: cents // 100),
        FieldType.DATE: st.dates(),
    }[field.kind]
    return strategy if field.required else strategy | st.none()


def test_layout_covers_record_without_gaps():
    positions = [
        position
        for field in QUOTE_LAYOUT
        for position in range(field.start, field.start + field.width)
    ]
    assert positions == list(range(1, 246)) and RECORD_LENGTH == 245


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.fixed_dictionaries({f.name: make_field_strategy(f) for f in QUOTE_LAYOUT}),
        min_size=8,
        max_size=12,
    )
)
def test_quotes_round_trip_through_archive(spark, quotes):
    inspected = InspectedArchives(
        make_df(spark, [make_archive(2023, *quotes)], ARCHIVES)
    )
    assert_same_rows(inspected.quotes(), quotes)


def test_parser_matches_reference_for_mutations_at_every_position(spark):
    line = format_record(make_quote())
    mutated_lines = [
        line[:pos] + char + line[pos + 1 :]
        for pos in range(RECORD_LENGTH)
        for char in ("", " ", "\t", ";", "É", "9")
    ]
    mutated_lines += [line[:pos] for pos in range(RECORD_LENGTH)]
    parsed = list(map(by_hand.parse, mutated_lines))
    lines_df = make_lines_df(spark, mutated_lines)
    valid_rows = [
        {"file_id": 0, "line_no": line_no, **fields}
        for line_no, fields in enumerate(parsed)
        if fields
    ]
    assert_same_rows(parse_records(lines_df.filter(is_valid_record())), valid_rows)
    invalid_line_numbers = {
        (line_no,) for line_no, fields in enumerate(parsed) if not fields
    }
    assert (
        set(collect_tuples(find_field_problems(lines_df), "line_no"))
        == invalid_line_numbers
    )


def test_parses_custom_layout(spark):
    layout = [
        Field("name", 1, 3, FieldType.TEXT, required=True),
        Field("price", 5, 4, FieldType.PRICE),
    ]
    lines_df = make_lines_df(spark, ["AB |0150", "   |0150"]).select("line")
    assert collect_tuples(
        parse_records(lines_df.filter(is_valid_record(layout)), layout)
    ) == [("AB", Decimal("1.50"))]
    assert collect_tuples(find_field_problems(lines_df, layout)) == [
        ("name", "missing", None)
    ]


@pytest.mark.parametrize("block_bytes", [1, 700])
def test_results_are_independent_of_block_boundaries(spark, block_bytes):
    quotes = [make_quote(f"Ç{n}", f"2023-12-0{n % 3 + 1}") for n in range(30)]
    text = b"\r\n \r\n" + make_quote_file(*quotes) + b"\t\n" * 999
    corrupt_zip = make_zip({"COTAHIST_A2023.TXT": text}, zipfile.ZIP_STORED).replace(
        b"TRAILER", b"TRAILED"
    )
    archives = [
        make_archive(2023, text=text),
        make_archive_row("COTAHIST_A2023.ZIP", corrupt_zip, feed=0),
    ]

    inspected = InspectedArchives(
        make_df(spark, archives, ARCHIVES), block_bytes=block_bytes
    )
    loaded = inspected.numbered_quotes(
        inspected.parcels().filter("day(data_pregao) <> 2")
    )
    assert_same_rows(
        loaded.rows, assign_ids(row for row in quotes if row["data_pregao"].day != 2)
    )

    lines_df = read_member_lines(
        make_df(spark, archives[:1], ARCHIVES), block_bytes=block_bytes
    )
    expected = [
        (n, n == 31, line)
        for n, line in enumerate(by_hand.open_archive(archives[0])[1])
    ]
    assert collect_tuples(lines_df, "line_no", "is_last", "line") == expected


def test_large_archive_is_split_across_partitions_and_loads_atomically(
    spark, as_if_large
):
    line = format_record(make_quote())
    records = [f"{line[:12]}{number:<12}{line[24:]}" for number in range(1, 40_001)]
    texts = [make_quote_file(*records, "a bad record"), make_quote_file(*records)]
    contents = [
        make_zip({"COTAHIST_A2023.TXT": text}, zipfile.ZIP_STORED) for text in texts
    ]
    archives = [
        make_archive_row("COTAHIST_A2023.ZIP", content, feed)
        for feed, content in enumerate(contents)
    ]
    inspected = InspectedArchives(make_df(spark, archives, ARCHIVES))
    loaded_df = inspected.numbered_quotes(inspected.parcels()).rows.withColumn(
        "task", spark_partition_id()
    )
    ids, tickers, partition_ids = zip(
        *collect_tuples(loaded_df, "id_pregao", "cod_negociacao", "task")
    )
    assert list(ids) == list(map(int, tickers)) == list(range(1, 40_001))
    assert len(set(partition_ids)) > 2


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_do_not_fail_job(spark, compression):
    valid_zip = make_zip(
        {"COTAHIST_A2023.TXT": make_quote_file(make_quote())}, compression
    )
    truncated = [valid_zip[:pos] for pos in range(len(valid_zip))]
    bit_flipped = [
        valid_zip[:pos] + bytes([byte ^ mask]) + valid_zip[pos + 1 :]
        for pos, byte in enumerate(valid_zip)
        for mask in (1, 255)
    ]
    archives = [
        make_archive_row("COTAHIST_A2023.ZIP", content, feed)
        for feed, content in enumerate([valid_zip, *truncated, *bit_flipped])
    ]
    statuses = [
        s
        for _, s in collect_tuples(
            archive_statuses(make_df(spark, archives, ARCHIVES)), "feed_id", "status"
        )
    ]
    assert len(statuses) == len(archives)
    assert statuses[: len(truncated) + 1] == ["sound"] + ["corrupt"] * len(truncated)
