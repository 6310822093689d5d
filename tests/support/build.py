"""Builders for synthetic quotes, files, archives and datasets."""

from __future__ import annotations

import io
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from quotemart.layout import QUOTE_LAYOUT, FieldType
from quotemart.plans.staging import import_stage
from quotemart.schema import STAGE, Table
from quotemart.sources import dataset

INPUT_TABLES = (
    dataset.STAGE_QUOTES,
    dataset.YEARLY_ARCHIVES,
    dataset.DAILY_ARCHIVES,
    dataset.QUOTE_LINES,
    dataset.QUOTE_BATCHES,
    dataset.STORED_COMPANIES,
    dataset.STORED_CLASSES,
    dataset.REFRESH_RUNS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(13,2)": pa.decimal128(13, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
HEADER, TRAILER = "00HEADER", "99TRAILER"


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_quote(ticker="AAAA3", on="2023-12-01", price="10.00", **overrides) -> dict:
    """Build a default cash-market quote with all prices equal, then apply `overrides`."""
    defaults = {
        field.name: Decimal(price) if field.kind is FieldType.PRICE else 1
        for field in QUOTE_LAYOUT
    }
    return defaults | {
        "data_pregao": day(on) if isinstance(on, str) else on,
        "cod_bdi": 2,
        "cod_negociacao": ticker,
        "tipo_mercado": 10,
        "nome_empresa": "ALFA",
        "especificacao_papel": "ON",
        "prazo_dias_merc_termo": None,
        "moeda_referencia": "R$",
        "volume_total_negociado": 100,
        "preco_exercicio": Decimal(0),
        "indicador_correcao_precos": "0",
        "data_vencimento": "99991231",
        "preco_exercicio_pontos": 0,
        "cod_isin": "ZZAAAA000001",
        "num_distribuicao_papel": 100,
        **overrides,
    }


def assign_ids(quotes, offset=0) -> list[dict]:
    return [
        {**row, "id_pregao": quote_id}
        for quote_id, row in enumerate(quotes, offset + 1)
    ]


def format_record(quote: dict, **raw_fields: str) -> str:
    """Format a quote as a fixed-width line. `raw_fields` overrides individual fields with literal text."""
    line = ""
    for field in QUOTE_LAYOUT:
        value = quote[field.name]
        if field.name in raw_fields:
            text = raw_fields[field.name]
        elif value is None or field.kind is FieldType.TEXT:
            text = value or ""
        elif field.kind is FieldType.DATE:
            text = value.isoformat().replace("-", "")
        else:
            text = str(
                int(value if field.kind is FieldType.NUMBER else value * 100)
            ).zfill(field.width)
        assert len(text) <= field.width, field
        line += text.ljust(field.width)
    return line


def make_quote_file(*records: dict | str) -> bytes:
    lines = [
        HEADER,
        *(row if isinstance(row, str) else format_record(row) for row in records),
        TRAILER,
    ]
    return "".join(f"{line}\r\n" for line in lines).encode()


def make_zip(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_archive_row(
    name: str, content: bytes, feed=1, at=datetime(2024, 1, 1, tzinfo=UTC)
) -> dict:
    return {"feed_id": feed, "archive_name": name, "landed_at": at, "content": content}


def make_archive(
    period: int | str, *records: dict | str, text: bytes | None = None, **metadata
) -> dict:
    """Build an archive row for a year or ISO date, containing `text` if given and `records` otherwise."""
    stem = (
        f"COTAHIST_A{period}"
        if isinstance(period, int)
        else f"COTAHIST_D{day(period):%d%m%Y}"
    )
    content = make_zip(
        {f"{stem}.TXT": make_quote_file(*records) if text is None else text}
    )
    return make_archive_row(f"{stem}.ZIP", content, **metadata)


def write_archives(landing_dir: Path | str, *archives: dict) -> str:
    """Write archives to a landing directory, partitioned by feed ID."""
    for row in archives:
        feed_dir = Path(landing_dir, f"feed_id={row['feed_id']}")
        feed_dir.mkdir(parents=True, exist_ok=True)
        (feed_dir / row["archive_name"]).write_bytes(row["content"])
    return str(landing_dir)


def make_arrow_table(table: Table, rows) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, rows, table: Table = STAGE):
    return spark.createDataFrame(make_arrow_table(table, rows))


def seed_stage(warehouse, *quotes: dict) -> list[dict]:
    """Seed the staging table with `quotes` and return them with their assigned IDs."""
    with warehouse.transaction() as transaction:
        import_stage(transaction, make_df(warehouse.spark, assign_ids(quotes)))
    return assign_ids(quotes)


def write_dataset(data_dir: Path, **rows) -> str:
    """Write all input tables as Parquet. Tables not listed in `rows` are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table: Table, rows) -> None:
    """Append a Parquet file to a dataset table stored as a directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
