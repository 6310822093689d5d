"""Extract ZIP archives on the executors, since Spark's built-in readers do not support them.

Each member is decompressed incrementally and emitted in blocks of about a megabyte, so memory use does
not grow with member size and Spark can distribute the blocks of one large archive across many tasks.
"""

from __future__ import annotations

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemart.functions.archive_names import member_name
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20
_LINES_PER_BATCH = 16_384

_BLOCK_DDL = """
    feed_id bigint, archive_name string, first_line bigint, is_last boolean, lines array<string>,
    problem string
"""
_BLOCK_TYPES = {
    "feed_id": pa.int64(),
    "archive_name": pa.string(),
    "first_line": pa.int64(),
    "is_last": pa.bool_(),
    "lines": pa.list_(pa.string()),
    "problem": pa.string(),
}

# Exceptions raised by `zipfile` and its codecs, depending on which part of an archive is corrupt.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _UnreadableArchiveError(Exception):
    """Raised when an archive's member cannot be read. The message is the reason code."""


def _read_chunks(
    content: bytes | None, member: str, block_bytes: int
) -> Iterator[bytes]:
    """Yield the member in chunks of `block_bytes`. The checksum is verified when the last chunk is read."""
    if content is None:
        raise _UnreadableArchiveError("too_large")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if member not in archive.namelist():
                raise _UnreadableArchiveError("no_member")
            with archive.open(member) as stream:
                while chunk := stream.read(block_bytes):
                    yield chunk
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _UnreadableArchiveError("corrupt") from error


def _decode_chunks(chunks: Iterator[bytes], encoding: str) -> Iterator[str]:
    try:
        yield from codecs.iterdecode(chunks, encoding)
    except UnicodeDecodeError as error:
        # Corruption can also cause decode errors. Read to the end so that the checksum can rule it out.
        for _ in chunks:
            pass
        raise _UnreadableArchiveError("not_utf8") from error


def _truncate_line(line: str, n_chars: int) -> str:
    """Truncate `line` to `n_chars`, plus up to two characters from the remainder.

    The first non-blank character keeps the line from appearing blank, and the last may begin a CRLF.
    """
    remainder = line[n_chars:]
    return line[:n_chars] + remainder[:-1].lstrip(" \t")[:1] + remainder[-1:]


def _split_lines(
    chunks: Iterator[str], needed_chars: int | None
) -> Iterator[list[str]]:
    """Yield the non-blank lines completed by each chunk, if any, buffering partial lines between chunks."""
    buffer = [""]
    for chunk in chunks:
        buffer.append(chunk)
        if "\n" in chunk:
            *complete_lines, remainder = (
                "".join(buffer).replace("\r\n", "\n").split("\n")
            )
            buffer = [remainder]
            if lines := [line for line in complete_lines if line.lstrip(" \t")]:
                yield lines
        elif needed_chars is not None:
            buffer = [_truncate_line("".join(buffer), needed_chars)]
    if (last_line := "".join(buffer)).lstrip(" \t"):
        yield [last_line]


def _number_blocks(
    blocks: Iterator[list[str]],
) -> Iterator[tuple[int, bool, list[str], str | None]]:
    first_line = 0
    try:
        current_block = next(blocks, [])
        for next_block in blocks:
            yield first_line, False, current_block, None
            first_line, current_block = first_line + len(current_block), next_block
        yield first_line, True, current_block, None
    except _UnreadableArchiveError as error:
        yield first_line, True, [], str(error)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=pa.schema(_BLOCK_TYPES))


def _extract_partition(
    batches: Iterator[pa.RecordBatch],
    encoding: str,
    block_bytes: int,
    needed_chars: int | None,
) -> Iterator[pa.RecordBatch]:
    rows, n_lines = [], 0
    for batch in batches:
        for feed_id, archive_name, member, content in zip(*batch.to_pydict().values()):
            blocks = _split_lines(
                _decode_chunks(_read_chunks(content, member, block_bytes), encoding),
                needed_chars,
            )
            for first_line, is_last, lines, problem in _number_blocks(blocks):
                rows.append(
                    (feed_id, archive_name, first_line, is_last, lines, problem)
                )
                n_lines += 1 + len(lines)
                if n_lines >= _LINES_PER_BATCH:
                    yield _to_record_batch(rows)
                    rows, n_lines = [], 0
    if rows:
        yield _to_record_batch(rows)


def extract_blocks(
    archives: DataFrame,
    encoding: str = "utf-8",
    block_bytes: int = BLOCK_BYTES,
    needed_chars: int | None = None,
) -> DataFrame:
    """Extract each archive's member into blocks of non-blank `lines`, with at least one block per archive.

    `first_line` is the number of non-blank lines before the block, and `is_last` marks the final
    block. An unreadable archive never fails the job: its final block reports the `problem` ('corrupt',
    'no_member', 'not_utf8', or 'too_large' for null content), and callers must discard its earlier
    blocks. If `needed_chars` is set, lines longer than a chunk may be truncated, preserving only that
    many leading characters and whether the line is blank.
    """
    extract = partial(
        _extract_partition,
        encoding=codecs.lookup(encoding).name,
        block_bytes=block_bytes,
        needed_chars=needed_chars,
    )
    members = archives.select(
        "feed_id", "archive_name", member_name().alias("member"), "content"
    )
    return members.mapInArrow(extract, _BLOCK_DDL)
