"""Pure-Python, row-by-row reference implementation of the ingestion rules, used to verify the Spark jobs."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from datetime import date, timedelta
from decimal import Decimal

from quotemart.layout import QUOTE_LAYOUT, Field, FieldType
from quotemart.schema import DIMENSION_KEYS


def _parse_field(field: Field, text: str):
    if not text and not field.required:
        return None
    if field.kind is FieldType.TEXT:
        return text
    if not (text.isascii() and text.isdigit()) or (
        field.kind is FieldType.DATE and len(text) < 8
    ):
        raise ValueError(text)
    if field.kind is FieldType.DATE:
        return date.fromisoformat(text)
    return {
        FieldType.PRICE: Decimal(text) / 100,
        FieldType.WHOLE: int(text) // 100,
    }.get(field.kind, int(text))


def parse(line: str) -> dict | None:
    """Parse a fixed-width record into its fields, or return None if it is invalid."""
    try:
        return {
            f.name: _parse_field(f, line[f.start - 1 :][: f.width].strip(" \t"))
            for f in QUOTE_LAYOUT
        }
    except ValueError:
        return None


def year_named(name: str) -> int | None:
    match = re.fullmatch(r"COTAHIST_A([0-9]{4})\.ZIP", name)
    return match and int(match[1])


def day_named(name: str) -> date | None:
    match = re.fullmatch(r"COTAHIST_D([0-9]{2})([0-9]{2})([0-9]{4})\.ZIP", name)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def open_archive(row: dict) -> tuple[str, list[str] | None]:
    """Return an archive's status and its non-blank lines (None if unreadable)."""
    try:
        content = zipfile.ZipFile(io.BytesIO(row["content"])).read(
            row["archive_name"][:-4] + ".TXT"
        )
        lines = [
            line for line in re.split("\r?\n", content.decode()) if line.strip(" \t")
        ]
    except KeyError:
        return "no_member", None
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", None
    except UnicodeDecodeError:
        return "not_utf8", None
    return "sound" if all(map(parse, lines[1:-1])) else "bad_record", lines


def read_valid_files(
    archives: list[dict], parse_period, period_filter
) -> list[list[dict]]:
    """Return the records of each valid archive matching `period_filter`, ordered by period and feed."""
    keyed_archives = [
        (parse_period(row["archive_name"]), row["feed_id"], row) for row in archives
    ]
    extracted = [
        open_archive(row)
        for *_, row in sorted(
            entry
            for entry in keyed_archives
            if entry[0] is not None and period_filter(entry[0])
        )
    ]
    return [
        list(map(parse, lines[1:-1]))
        for status, lines in extracted
        if status == "sound"
    ]


def read_valid_records(
    archives: list[dict], parse_period, period_filter=lambda period: True
) -> list[dict]:
    return [
        row
        for records in read_valid_files(archives, parse_period, period_filter)
        for row in records
    ]


def previous_weekday(run_date: date) -> date:
    previous_day = run_date - timedelta(1)
    return (
        previous_day if previous_day.weekday() < 5 else previous_weekday(previous_day)
    )


def get_max_id(stage: list[dict]) -> int:
    return max((row["id_pregao"] for row in stage), default=0)


def filter_new_dates(records: list[dict], stage: list[dict]) -> list[dict]:
    staged_dates = {row["data_pregao"] for row in stage}
    return [row for row in records if row["data_pregao"] not in staged_dates]


def has_keys(row: dict) -> bool:
    return all(row[key] is not None for key in DIMENSION_KEYS)


def can_publish(stage: list[dict], run_date: date) -> bool:
    return all(
        has_keys(row)
        and date(2018, 1, 1) <= (row["data_pregao"] or run_date) <= run_date
        for row in stage
    )
