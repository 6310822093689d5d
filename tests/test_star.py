"""Tests for star schema validation, publishing and incremental updates."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from quotemart.plans import star
from quotemart.plans.dimensions import Calendar, KeyProfile, fact_rows
from quotemart.plans.incremental import sync_star, update_star
from quotemart.plans.intake import ARCHIVE_PROBLEMS
from quotemart.plans.versions import deduplicate_stage
from quotemart.schema import CLASSES, COMPANIES, FACT, FOREIGN_KEYS, STAGE, STAR_TABLES
from tests.support.build import (
    make_archive,
    day,
    make_df,
    write_archives,
    assign_ids,
    make_quote,
    seed_stage,
)
from tests.support.compare import assert_same_rows, collect_tuples

CALENDAR = Calendar(day("2023-12-01"))


def test_rebuild_reports_violations_and_keeps_published_star(warehouse):
    existing_rows = seed_stage(warehouse, make_quote("OLD3"), make_quote("OLD3", None))
    assert star.rebuild_star(warehouse, CALENDAR).published

    seed_stage(
        warehouse,
        make_quote("NEW3"),
        make_quote(None, cod_bdi=None),
        make_quote(None),
        make_quote("NEW3", "2017-12-29"),
    )
    build = star.rebuild_star(warehouse, CALENDAR)
    assert not build.published and build.tables[FACT].count() == 2
    assert_same_rows(warehouse.read(FACT), existing_rows)
    assert_same_rows(warehouse.read(COMPANIES), existing_rows[:1])
    assert collect_tuples(
        warehouse.read(star.STAR_VIOLATIONS), *star.STAR_VIOLATIONS.columns
    ) == [
        ("dim_cod_bdi", "cod_bdi", "null_key", None, 1, 2),
        ("dim_empresas", "cod_negociacao", "null_key", None, 2, 2),
        ("fato_pregao", "data_pregao", "outside_calendar", "2017-12-29", 1, 4),
    ]


def test_all_six_primary_and_five_foreign_keys_are_checked(spark):
    profile = KeyProfile(make_df(spark, assign_ids([make_quote()])))
    orphan_quote = make_quote(
        "X", "2023-11-30", cod_bdi=3, tipo_mercado=4, especificacao_papel="X"
    )
    tables = profile.dimensions(Calendar(CALENDAR.last_day, CALENDAR.last_day))
    tables[FACT] = fact_rows(make_df(spark, assign_ids([orphan_quote])))
    violations_df = star.find_violations(
        {table: df.union(df) for table, df in tables.items()}, profile, CALENDAR
    )
    assert collect_tuples(
        violations_df, "table_name", "column_name", "problem", "n_rows"
    ) == sorted(
        [(table.name, *table.key, "repeated", 2) for table in STAR_TABLES]
        + [(FACT.name, column, "orphan", 2) for column in FOREIGN_KEYS]
    )


def test_null_and_duplicate_ids_are_distinguished_from_null_foreign_keys(spark):
    staged_rows = [
        make_quote(on=None, id_pregao=quote_id)
        for quote_id in (None, None, -1, -1, 0, 63, 64, 64, 70)
    ]
    staged_rows += [
        make_quote("", "2017-12-29", id_pregao=200),
        dict.fromkeys(make_quote()) | {"id_pregao": 201},
    ]
    profile = KeyProfile(make_df(spark, staged_rows))
    tables = profile.dimensions(CALENDAR) | {
        FACT: fact_rows(make_df(spark, [*staged_rows, make_quote("X", id_pregao=None)]))
    }
    assert collect_tuples(
        star.find_violations(tables, profile, CALENDAR), *star.STAR_VIOLATIONS.columns
    ) == [
        ("dim_cod_bdi", "cod_bdi", "null_key", None, 1, 201),
        ("dim_empresas", "cod_negociacao", "null_key", None, 1, 201),
        ("dim_papeis", "especificacao_papel", "null_key", None, 1, 201),
        ("dim_tipo_mercado", "tipo_mercado", "null_key", None, 1, 201),
        ("fato_pregao", "cod_negociacao", "orphan", "X", 1, None),
        ("fato_pregao", "data_pregao", "outside_calendar", "2017-12-29", 1, 200),
        ("fato_pregao", "id_pregao", "null_key", None, 3, None),
        ("fato_pregao", "id_pregao", "repeated", "-1..-1", 2, None),
        ("fato_pregao", "id_pregao", "repeated", "64..70", 3, None),
    ]


def test_orphan_key_is_reported_once_across_code_combinations(spark):
    staged_rows = [make_quote(), make_quote(cod_bdi=96, especificacao_papel="PN")]
    profile = KeyProfile(make_df(spark, assign_ids(staged_rows)))
    orphan_rows = [
        row | {"tipo_mercado": 4}
        for row in (*staged_rows, *staged_rows, make_quote(cod_bdi=None))
    ]
    tables = profile.dimensions(CALENDAR) | {
        FACT: make_df(spark, assign_ids(orphan_rows), FACT)
    }
    violations_df = star.find_violations(tables, profile, CALENDAR)
    assert collect_tuples(
        violations_df, "column_name", "problem", "value", "n_rows"
    ) == [("tipo_mercado", "orphan", "4", 5)]


def test_incremental_update_does_not_reread_fact_stage_or_loaded_archives(
    warehouse, landing
):
    seed_stage(warehouse, make_quote("A"))
    star.rebuild_star(warehouse, CALENDAR)
    for uri in warehouse.read(STAGE).inputFiles() + warehouse.read(FACT).inputFiles():
        Path(urlsplit(uri).path).write_bytes(b"deliberately unreadable")
    first_archive = make_archive("2023-12-04", make_quote("B", "2023-12-04"))
    write_archives(landing.location, first_archive)
    assert update_star(warehouse, landing, CALENDAR.last_day).count() == 1
    write_archives(
        landing.location,
        first_archive | {"content": b"deliberately unreadable"},
        make_archive("2023-12-05", make_quote("C")),
    )
    assert collect_tuples(
        update_star(warehouse, landing, CALENDAR.last_day), "id_pregao"
    ) == [(3,)]
    assert warehouse.read(ARCHIVE_PROBLEMS).isEmpty()


def test_load_fact_returns_unmatched_row_count(spark, warehouse):
    staged_rows = seed_stage(
        warehouse,
        make_quote(),
        make_quote("OTHER3"),
        make_quote(especificacao_papel="PN"),
        make_quote(cod_bdi=None),
    )
    assert (
        star.load_fact(
            warehouse,
            make_df(spark, [make_quote()], COMPANIES),
            make_df(spark, [make_quote()], CLASSES),
        )
        == 3
    )
    assert_same_rows(warehouse.read(FACT), staged_rows[:1])
