"""A small synthetic edge-case dataset with many nulls, ties, extreme values and deliberately corrupted files."""

from __future__ import annotations

import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from quotemart.layout import QUOTE_LAYOUT, FieldType
from tests.support.build import (
    HEADER,
    TRAILER,
    make_archive,
    day,
    make_archive_row,
    make_quote,
    make_quote_file,
    format_record,
    make_zip,
)

# The last two values sort differently by code point than by UTF-16 code unit.
TICKERS = [
    "AAAA3",
    "aaaa3",
    "AAAA3 ",
    "BBBB4",
    "CCCC11",
    "ZZ1",
    "",
    None,
    "Ａ",
    "\U0001d518",
]
NAMES = ["ALFA", "alfa", "BETA", "AÇÚCAR", "D'OURO", "NA", "", None, "Ａ", "\U0001d518"]
# 1582-10-10 does not exist in the hybrid Julian/Gregorian calendar used by Java's legacy date classes.
MISTYPED_DATES = [*map(day, ["0001-01-01", "0223-12-29", "1582-10-10", "9999-12-31"])]
DATES = [
    None,
    *map(
        day,
        [
            "2011-12-30",
            "2017-12-29",
            "2018-01-01",
            "2019-12-31",
            "2020-02-29",
            "2020-12-31",
        ],
    ),
    *map(
        day,
        [
            "2021-01-01",
            "2021-01-08",
            "2021-01-16",
            "2021-02-01",
            "2022-06-04",
            "2023-12-28",
        ],
    ),
    *MISTYPED_DATES,
]
PRICES = [
    None,
    *map(
        Decimal,
        ["-1", "0", "0.01", "1", "1", "1.10", "2", "2.20", "1000", "99999999999.99"],
    ),
]
COUNTS = [None, -5, 0, 0, 1, 20, 20, 80, 10**16 - 1, 2**63 - 1]
VALUES_BY_COLUMN = {
    "cod_negociacao": TICKERS,
    "nome_empresa": NAMES,
    "data_pregao": DATES,
    "cod_bdi": [2, 2, 8, 13, 78, 96, None],
    "tipo_mercado": [10, 10, 10, 21, 30, 70, 80, None],
    "especificacao_papel": ["ON", "ON  NM", "ON NM", "on", "PN", None],
    "prazo_dias_merc_termo": [None, "030", "30"],
    "cod_isin": ["ZZ1", "ZZ2", "zz2", None],
    "num_distribuicao_papel": [100, 101, None],
    "fator_cotacao": [1, 1, 3, 1000, 0, None],
    "data_vencimento": [
        "20240119",
        "20210108",
        "20230230",
        "99991231",
        "2024011",
        "202401190",
        None,
    ],
    "numero_negocios": COUNTS,
    "volume_total_negociado": COUNTS,
    **{field.name: PRICES for field in QUOTE_LAYOUT if field.kind is FieldType.PRICE},
}


def _make_random_quotes(rng: Random, n: int) -> list[dict]:
    rows = [
        make_quote(
            **{name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
        )
        for _ in range(n)
    ]
    return rows + rng.choices(rows, k=n // 5)


def _make_price_histories(rng: Random) -> list[dict]:
    """Build cash-market price series with tied volumes across a year boundary, including one flat and one doubling."""
    dates = [date(2022, 10, 1) + timedelta(3 * n) for n in range(140)]
    rows = [
        make_quote("FLAT3", trade_date, "5", cod_isin="ZZFLAT") for trade_date in dates
    ]
    rows += [
        make_quote("DBL3", trade_date, Decimal("0.03") * 2**n, cod_isin=None)
        for n, trade_date in enumerate(dates[:30])
    ]
    for ticker_index in range(24):
        price = rng.randint(5, 40)
        for trade_date in sorted(rng.sample(dates, rng.choice([3, 21, 60, 130]))):
            price = max(1, price + rng.randint(-3, 3))
            fields = {
                "nome_empresa": f"FIRM {ticker_index}",
                "cod_isin": f"ZZ{ticker_index + (ticker_index % 6 > 0 and trade_date.year == 2023):04}",
                "volume_total_negociado": rng.choice([0, 100, 100, 200, None]),
            }
            rows.append(
                make_quote(
                    f"T{ticker_index}", trade_date, Decimal(price) / 10, **fields
                )
            )
    return rows


def make_edge_case_records(trade_date: str) -> tuple[list[str], list[str]]:
    """Return a list of valid edge-case records and a list of invalid records."""
    base_quote = make_quote(on=trade_date)
    valid_records = [
        format_record(base_quote),
        format_record(base_quote),
        format_record(base_quote) + " beyond the end",
        format_record(base_quote)[:-2],
        format_record(
            make_quote("\U0001d518É3", trade_date, nome_empresa="AÇÚCAR;\rS/A"),
            volume_total_negociado="9" * 18,
        ),
        format_record(
            base_quote,
            cod_negociacao="\t NA \t",
            cod_bdi=" 2",
            numero_negocios="\t7",
            preco_maximo="",
        ),
        format_record(
            base_quote,
            tipo_registro="",
            volume_total_negociado="199",
            preco_exercicio_pontos="99",
        ),
    ]
    invalid_records = [
        HEADER,
        "\x1a",
        format_record(base_quote)[:200],
        " " + format_record(base_quote),
        format_record(
            base_quote, cod_bdi="", preco_abertura="-100", preco_medio="1,00"
        ),
        format_record(
            base_quote, numero_negocios="1 2", fator_cotacao="+1", tipo_mercado="١٠"
        ),
        format_record(base_quote, preco_minimo="1;2", num_distribuicao_papel="10\r"),
        *(
            format_record(base_quote, data_pregao=text)
            for text in ("20230230", "2023011", "00000101", "2023-1-1")
        ),
    ]
    return valid_records, invalid_records


def _archives(period: int | str, trade_date: str, other_date: str) -> list[dict]:
    """Build valid and corrupt archives for one period, each from a separate feed, plus misnamed copies."""
    valid_records, invalid_records = make_edge_case_records(trade_date)
    name = make_archive(period)["archive_name"]
    member = name.replace(".ZIP", ".TXT")
    text = make_quote_file(*valid_records)
    uncompressed_zip = make_zip({member: text}, zipfile.ZIP_STORED)
    texts = [
        text,
        make_quote_file(
            make_quote("LATE3", other_date),
            make_quote("NEW3", trade_date, nome_empresa="NOVA"),
            make_quote("NODATE3", None),
        ),
        make_quote_file(),
        b"",
        HEADER.encode(),
        "\n".join(["", " \t", *valid_records, "", "\t", TRAILER, " "]).encode(),
        "\n".join([HEADER, *valid_records]).encode() + b"\r",
        make_quote_file(*valid_records, *invalid_records),
        make_quote_file(make_quote(on=trade_date, nome_empresa="AÇO"))
        .decode()
        .encode("latin-1"),
    ]
    contents = [make_zip({member: text}) for text in texts] + [
        make_zip({"README.TXT": b"\xff", member: text}),
        make_zip({member.lower(): text}),
        b"",
        b"<html>Not found</html>",
        uncompressed_zip[:-30],
        uncompressed_zip.replace(b"ALFA", b"ALFB"),
        uncompressed_zip.replace(b"ALFA", b"ALF\xff"),
    ]
    cutoff = datetime(2023, 12, 30, 22, tzinfo=UTC)
    rows = [
        make_archive_row(name, c, 20 - 3 * n, cutoff + timedelta(microseconds=n - 1))
        for n, c in enumerate(contents)
    ]
    return rows + [
        make_archive_row(invalid_name, contents[0], 99)
        for invalid_name in (name.lower(), f"{name}.tmp", f"{name}\n")
    ]


def _make_quote_lines() -> list[dict]:
    valid_records, invalid_records = make_edge_case_records("2021-03-04")
    files = [
        [HEADER, *valid_records, "", *invalid_records, TRAILER],
        ["", " \t", *valid_records, "\t"],
        [HEADER, valid_records[0], TRAILER, "\x1a"],
        [HEADER, TRAILER],
        [valid_records[0], valid_records[0]],
        [valid_records[0]],
        ["", " "],
    ]
    return [
        {"file_id": file_id, "line_no": 3 * position, "line": line}
        for file_id, lines in enumerate(files)
        for position, line in enumerate(lines)
    ]


def _make_quote_batches(rng: Random, staged_quotes: list[dict]) -> list[dict]:
    quotes = _make_random_quotes(rng, 200) + rng.sample(staged_quotes, 60)
    rows = [
        {**row, "batch_id": rng.choice([-1, 2, 3, 10**12]), "row_no": n}
        for n, row in enumerate(quotes)
    ]
    for batch_id, name in enumerate(
        ["\U0001d518" * 255, "X" * 255 + " ", "Y" * 2000], 4
    ):
        rows.append(
            make_quote(
                f"LONG{batch_id}", nome_empresa=name, batch_id=batch_id, row_no=0
            )
        )
        rows.append(
            make_quote(
                f"LONG{batch_id}", "2032-01-05", cod_bdi=97, batch_id=batch_id, row_no=1
            )
        )
    return rows + rng.choices(rows, k=40)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    quotes = _make_random_quotes(rng, 700) + _make_price_histories(rng)
    quotes.append(
        make_quote("VOID3", "2019-12-31", especificacao_papel="UNT", preco_maximo=None)
    )
    quotes[-1]["volume_total_negociado"] = None
    ids = rng.sample(range(-50, 20_000), len(quotes))
    run_dates = [
        "2024-01-03",
        "2023-12-29",
        "2023-12-30",
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    tables = {
        "stage_quotes": [
            {**row, "id_pregao": quote_id} for row, quote_id in zip(quotes, ids)
        ],
        "quote_batches": _make_quote_batches(rng, quotes),
        "quote_lines": _make_quote_lines(),
        "yearly_archives": [
            *_archives(2021, "2021-03-04", "2020-12-31"),
            make_archive(2018, make_quote("OLD3", "2018-01-02"), feed=20),
            make_archive(2017, make_quote("OLDER3", "2017-01-02")),
        ],
        "daily_archives": [
            *_archives("2023-12-29", "2023-12-29", "2023-12-28"),
            make_archive("2023-12-28", make_quote(on="2023-12-28")),
            make_archive(
                "2024-01-02",
                make_quote(on="2023-12-29"),
                make_quote("JAN3", "2024-01-02"),
            ),
            make_archive(
                "2024-01-04",
                make_quote(None, "2024-01-04"),
                make_quote("FAR3", "2032-01-05"),
            ),
            make_archive(
                "2024-01-05",
                *(make_quote("TYPO3", trade_date) for trade_date in MISTYPED_DATES),
            ),
            make_archive_row(
                "COTAHIST_D31112023.ZIP",
                make_zip({"COTAHIST_D31112023.TXT": make_quote_file(make_quote())}),
            ),
        ],
        "stored_companies": [
            {"cod_negociacao": ticker, "nome_empresa": name}
            for ticker, name in [
                ("AAAA3", "ALFA S/A"),
                ("BBBB4", None),
                ("", "BLANK"),
                ("GONE3", "GONE"),
            ]
        ],
        "stored_classes": [
            {"especificacao_papel": name} for name in ("ON", "ON NM", "UNUSED")
        ],
        "refresh_runs": [
            {"run_id": n, "run_date": day(text)} for n, text in enumerate(run_dates)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
