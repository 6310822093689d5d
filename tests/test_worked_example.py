"""End-to-end CLI tests, from ZIP archives to reports, using twelve quotes with hand-computed results."""

import pytest

from quotemart import cli
from quotemart.plans.reports import build_reports
from quotemart.queries.__main__ import main as run_query
from quotemart.schema import (
    CALENDAR,
    CATEGORIES,
    CLASSES,
    COMPANIES,
    FACT,
    MARKETS,
    STAGE,
)
from quotemart.sources.warehouse import Warehouse
from tests.support.build import (
    make_archive,
    day,
    write_archives,
    make_quote,
    format_record,
)
from tests.support.compare import collect_tuples

FIELDS = (
    "cod_bdi",
    "tipo_mercado",
    "nome_empresa",
    "especificacao_papel",
    "numero_negocios",
    "cod_isin",
)
# Date, ticker, price, volume in cents, distribution number, then FIELDS.
QUOTES = [
    ("2018-01-02", "AAAA3", "10.50", 10099, 100, 2, 10, "ALFA", "ON", 10, "ZZA1"),
    ("2018-01-02", "BBBB4", "20.00", 20000, 105, 2, 10, "BETA", "PN", 900, "ZZB2"),
    ("2018-01-03", "AAAA3", "11.00", 10099, 100, 2, 10, "ALFA", "ON", 10, "ZZA1"),
    ("2019-04-01", "AAAA3", "12.00", 30000, 101, 2, 10, "ALFA", "ON", 10, "ZZA1"),
    ("2019-04-01", "AAAA3F", "12.01", 199, 101, 96, 20, "ALFA", "ON", 1, "ZZA1"),
    ("2020-02-28", "AAAA3", "13.00", 40000, 101, 2, 10, "ALFA", "ON", 10, "ZZA1"),
    ("2021-07-01", "AAAA3", "14.00", 50000, 102, 2, 10, "AGORA", "ON NM", 10, "ZZA1"),
    ("2022-10-03", "AAAA3", "15.00", 60000, 102, 2, 10, "AGORA", "ON NM", 10, "ZZA1"),
    ("2022-10-03", "BBBB4T", "999.99", 70000, 106, 62, 30, "BETA", "PN", 900, "ZZB1"),
    ("2023-11-30", "AAAA3", "16.00", 80000, 103, 2, 10, "AGORA", "ON NM", 10, "ZZA1"),
    ("2023-11-30", "CCCC11", "5.00", 90050, 100, 13, 21, "GAMA", "CI", 5, "ZZC1"),
    ("2023-11-30", "BBBBL20", "0.35", 100, 104, 78, 70, "BETA", "PN", 900, "ZZB3"),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Warehouse:
    records_by_year = {}
    for trade_date, ticker, price, volume, distribution, *values in QUOTES:
        quote = make_quote(
            ticker,
            trade_date,
            price,
            num_distribuicao_papel=distribution,
            **dict(zip(FIELDS, values)),
        )
        records_by_year.setdefault(day(trade_date).year, []).append(
            format_record(quote, volume_total_negociado=f"{volume:018}")
        )
    landing = write_archives(
        tmp_path_factory.mktemp("landing"),
        *(make_archive(year, *records) for year, records in records_by_year.items()),
    )
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert cli.main(["backfill", landing, "--warehouse", root], spark) == 0
    assert cli.main(["refresh", landing, "2023-12-31", "--warehouse", root], spark) == 0
    return Warehouse(spark.newSession(), root)


def format_rows(rows) -> str:
    return "; ".join(",".join(map(str, row)) for row in rows)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            "top_volume_by_year",
            "ALFA,AAAA3,2018,200; BETA,BBBB4,2018,200; ALFA,AAAA3,2019,300; ALFA,AAAA3,2020,400; "
            "ALFA,AAAA3,2021,500; BETA,BBBB4T,2022,700; GAMA,CCCC11,2023,900",
        ),
        ("top_companies_by_sessions", "ALFA,7; BETA,3; GAMA,1"),
        ("quotes_per_company", "ALFA,8; BETA,3; GAMA,1"),
        ("highest_price_class", "PN,999.99"),
        (
            "busiest_days",
            "2023-11-30,3; 2018-01-02,2; 2019-04-01,2; 2022-10-03,2; 2018-01-03,1; 2020-02-28,1; 2021-07-01,1",
        ),
    ],
)
def test_reports(example, report, expected):
    assert format_rows(collect_tuples(build_reports(example)[report])) == expected


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (MARKETS, "10,VISTA; 20,FRACIONARIO; 21,None; 30,TERMO; 70,OPCOES DE COMPRA"),
        (
            CATEGORIES,
            "2,LOTE PADRAO; 13,None; 62,MERCADO A TERMO; 78,OPCOES DE COMPRA; 96,MERCADO FRACIONARIO",
        ),
        (
            COMPANIES,
            "AAAA3,ALFA; AAAA3F,ALFA; BBBB4,BETA; BBBB4T,BETA; BBBBL20,BETA; CCCC11,GAMA",
        ),
        (CLASSES, "CI,100,ZZC1; ON,100,ZZA1; ON NM,102,ZZA1; PN,105,ZZB2"),
    ],
)
def test_dimensions(example, table, expected):
    assert format_rows(collect_tuples(example.read(table), *table.columns)) == expected


def test_ids_are_assigned_in_source_file_order(example):
    expected = [(quote_id, row[1]) for quote_id, row in enumerate(QUOTES, 1)]
    for table in (STAGE, FACT):
        assert (
            collect_tuples(example.read(table), "id_pregao", "cod_negociacao")
            == expected
        )
    assert example.read(CALENDAR).count() == 2191


def test_cli_runs_sql_and_reports(example, tmp_path, capsys):
    sql = "SELECT year, count(*) FROM fato_pregao JOIN dim_calendar ON date = data_pregao GROUP BY year"
    output_path = str(tmp_path / "result")
    cli.main(
        ["sql", sql, "--warehouse", example.root, "--output", output_path],
        example.spark,
    )
    assert dict(collect_tuples(example.spark.read.parquet(output_path)))[2018] == 3
    cli.main(
        ["report", "highest_price_class", "--warehouse", example.root], example.spark
    )
    assert "999.99" in capsys.readouterr().out


def test_cli_returns_rejected_exit_code_when_star_validation_fails(example):
    assert (
        cli.main(
            ["rebuild-star", "2022-12-31", "--warehouse", example.root], example.spark
        )
        == cli.EXIT_REJECTED
    )


def test_cli_report_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["report", "busiest_days", "--warehouse", str(tmp_path)], spark)


def test_cli_runs_dataset_query(spark, data_root, capsys):
    run_query(["dim_tipo_mercado", str(data_root / "sf0.001")], spark)
    assert "VISTA" in capsys.readouterr().out
