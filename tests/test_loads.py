"""Tests for load output, error reporting, failure recovery and idempotency."""

from dataclasses import replace

import pytest

from quotemart.plans import intake, nightly, versions
from quotemart.plans.backfill import backfill, reload_year
from quotemart.plans.staging import append_quotes, import_stage
from quotemart.schema import CALENDAR, FACT, STAGE
from quotemart.sources import dataset
from quotemart.sources.landing import LandingFolder
from tests.support.build import (
    HEADER,
    TRAILER,
    make_archive,
    day,
    make_df,
    write_archives,
    make_archive_row,
    assign_ids,
    make_quote,
    format_record,
    seed_stage,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopped_at_commit

THURSDAY = "2023-11-30"
FRIDAY = "2023-12-01"
MONDAY = "2023-12-04"


def read_archive_problems(warehouse):
    return collect_tuples(
        warehouse.read(intake.ARCHIVE_PROBLEMS), *intake.ARCHIVE_PROBLEMS.columns
    )


def make_batches_df(spark, *quotes_by_batch):
    rows = [
        {**row, "batch_id": batch_id, "row_no": row_no}
        for batch_id, quotes in enumerate(quotes_by_batch)
        for row_no, row in enumerate(quotes)
    ]
    return make_df(spark, rows, dataset.QUOTE_BATCHES)


def test_backfill_reports_problems_and_replaces_stage_atomically(warehouse, landing):
    existing_rows = seed_stage(warehouse, make_quote("OLD3"))
    quote_2022 = make_quote("A", "2022-01-03")
    quote_2023 = make_quote("B", "2023-01-02")
    write_archives(
        landing.location,
        make_archive(2023, quote_2023, feed=1),
        make_archive(2022, quote_2022, feed=2),
        make_archive_row("COTAHIST_A2023.ZIP", b"not a zip", feed=2),
    )
    with stopped_at_commit():
        backfill(warehouse, landing, range(2022, 2024))
    assert_same_rows(warehouse.read(STAGE), existing_rows)
    for _ in range(2):
        backfill(warehouse, landing, range(2022, 2024))
        assert_same_rows(warehouse.read(STAGE), assign_ids([quote_2022, quote_2023]))
        assert read_archive_problems(warehouse) == [
            (1, "COTAHIST_A2022.ZIP", "absent"),
            (2, "COTAHIST_A2023.ZIP", "corrupt"),
        ]


def test_landing_folder_loads_as_single_feed_with_custom_encoding(
    spark, warehouse, tmp_path
):
    accented_quote = make_quote(nome_empresa="AÇÚCAR")
    archive = make_archive(
        2023,
        text=f"{HEADER}\n{format_record(accented_quote)}\n{TRAILER}".encode("latin-1"),
    )
    (tmp_path / archive["archive_name"]).write_bytes(archive["content"])
    backfill(
        warehouse, LandingFolder(spark, str(tmp_path), "latin-1"), range(2022, 2024)
    )
    assert_same_rows(warehouse.read(STAGE), assign_ids([accented_quote]))
    assert read_archive_problems(warehouse) == [(0, "COTAHIST_A2022.ZIP", "absent")]


def test_load_ignores_archive_changes_after_inspection(warehouse, landing):
    archive = make_archive(2023, make_quote())
    write_archives(landing.location, archive)
    inspected = intake.inspect_requested_archives(landing, [archive["archive_name"]])
    write_archives(
        landing.location, archive | {"content": bytes(len(archive["content"]))}
    )
    transaction = warehouse.begin()
    append_quotes(transaction, inspected.numbered_quotes(inspected.parcels()))
    assert_same_rows(transaction.read(STAGE), assign_ids([make_quote()]))


def test_reload_year_requires_valid_records_and_is_safe_to_retry(warehouse, landing):
    existing_rows = seed_stage(
        warehouse,
        make_quote(on="2020-06-01"),
        make_quote(on=None),
        make_quote(on="2021-06-01"),
    )
    new_quote = make_quote("NEW3", "2021-07-01")
    write_archives(
        landing.location,
        make_archive(2021, new_quote, "a bad record"),
        make_archive(2021, make_quote(on="2022-01-03"), feed=2),
    )
    reload_year(warehouse, landing, 2021)
    assert_same_rows(warehouse.read(STAGE), existing_rows)

    write_archives(landing.location, make_archive(2021, new_quote))
    with stopped_at_commit():
        reload_year(warehouse, landing, 2021)
    reload_year(warehouse, landing, 2021)
    assert_same_rows(
        warehouse.read(STAGE), existing_rows[:2] + assign_ids([new_quote], 3)
    )


def test_refresh_interrupted_before_star_rebuild_resumes_without_duplicates(
    warehouse, landing
):
    write_archives(landing.location, make_archive(FRIDAY, make_quote(on=FRIDAY)))
    with stopped_at_commit(after=True):
        nightly.refresh(warehouse, landing, day(MONDAY))
    assert warehouse.read(FACT).isEmpty()
    assert nightly.refresh(warehouse, landing, day(MONDAY)).published
    assert_same_rows(warehouse.read(FACT), assign_ids([make_quote(on=FRIDAY)]))

    nightly.refresh(
        warehouse, landing, day("2023-12-03"), nightly.DuplicateDatePolicy.APPEND
    )
    assert_same_rows(warehouse.read(FACT), assign_ids([make_quote(on=FRIDAY)] * 2))


def test_pending_runs_resume_after_interruption_and_keep_last_published_star(
    spark, warehouse, landing
):
    # Thursday's archive has a quote dated two days ahead; Monday's has a quote with a null ticker.
    quotes = assign_ids(
        [
            make_quote(on=THURSDAY),
            make_quote(on="2023-12-02"),
            make_quote(on=FRIDAY),
            make_quote(None, MONDAY),
        ]
    )
    write_archives(
        landing.location,
        make_archive(THURSDAY, *quotes[:2]),
        make_archive(FRIDAY, quotes[2]),
        make_archive(MONDAY, quotes[3]),
    )
    schedule = [
        {"run_id": 10 - n, "run_date": day(f"2023-12-0{n}")} for n in range(1, 6)
    ]
    runs_df = make_df(spark, schedule, dataset.REFRESH_RUNS)
    with stopped_at_commit(after=True):
        nightly.execute_pending_runs(warehouse, landing, runs_df, runs_per_commit=4)
    nightly.execute_pending_runs(warehouse, landing, runs_df, runs_per_commit=1)

    run_log_df = warehouse.read(nightly.RUN_LOG).orderBy("run_date")
    assert collect_tuples(
        run_log_df.select(
            "rows_appended", "rows_skipped", "stage_rows", "published", "fact_rows"
        )
    ) == [
        (2, 0, 2, False, 0),
        (1, 0, 3, True, 3),
        (0, 1, 3, True, 3),
        (0, 1, 3, True, 3),
        (1, 0, 4, False, 3),
    ]
    assert_same_rows(warehouse.read(STAGE), quotes)
    assert_same_rows(warehouse.read(FACT), quotes[:3])
    assert collect_tuples(warehouse.read(CALENDAR).selectExpr("max(date)")) == [
        (day(MONDAY),)
    ]


def test_unreadable_archive_members_are_reported(warehouse, landing):
    write_archives(
        landing.location,
        make_archive(2022, text=b"\xff"),
        make_archive(2023, "a bad record"),
    )
    assert intake.extract_archive_members(warehouse, landing.archives()).count() == 3
    assert read_archive_problems(warehouse) == [(1, "COTAHIST_A2022.ZIP", "not_utf8")]


def test_bad_records_are_quarantined_with_file_id_and_line_number(spark, warehouse):
    raw_lines = [HEADER, format_record(make_quote()), "a bad record", TRAILER]
    line_rows = [
        {"file_id": 7, "line_no": line_no, "line": line}
        for line_no, line in enumerate(raw_lines)
    ]
    intake.parse_quote_files(warehouse, make_df(spark, line_rows, dataset.QUOTE_LINES))
    assert_same_rows(
        warehouse.read(intake.PARSED_QUOTES), [make_quote() | line_rows[1]]
    )
    assert_same_rows(warehouse.read(intake.BAD_RECORDS), [line_rows[2]])


def test_interrupted_deduplication_causes_no_data_loss(warehouse):
    rows = seed_stage(warehouse, make_quote(), make_quote(price="11"), make_quote())
    with stopped_at_commit():
        versions.deduplicate_stage(warehouse)
    assert_same_rows(warehouse.read(STAGE), rows)
    versions.deduplicate_stage(warehouse)
    assert_same_rows(warehouse.read(STAGE), rows[:2])


def test_merge_restatements_is_safe_to_rerun(spark, warehouse):
    unchanged_quote = make_quote(on="2020-01-02")
    restated_quote = make_quote(price="12")
    seed_stage(warehouse, unchanged_quote, make_quote(), make_quote(None))
    versions.initialize_current_quotes(warehouse)
    for action in ("updated", "unchanged"):
        versions.merge_restatements(
            warehouse,
            make_batches_df(
                spark, [make_quote(price="11"), make_quote(on=None)], [restated_quote]
            ),
        )
        expected = [
            unchanged_quote | {"action": "unchanged"},
            restated_quote | {"action": action},
        ]
        assert_same_rows(warehouse.read(versions.CURRENT_QUOTES), expected)
    assert (
        warehouse.read(versions.NULL_KEY_STAGED_QUOTES).count()
        == warehouse.read(versions.NULL_KEY_BATCH_QUOTES).count()
        == 1
    )


@pytest.mark.parametrize("with_keyed", [True, False])
def test_staged_rows_with_null_keys_are_quarantined_regardless_of_id(
    spark, warehouse, with_keyed
):
    invalid_quotes = [
        make_quote(None),
        make_quote(None, price="11"),
        make_quote(on=None),
        make_quote(on="2019-05-02", tipo_mercado=None),
    ]
    null_key_rows = [
        row | {"id_pregao": n}
        for row in (*invalid_quotes, dict.fromkeys(make_quote()))
        for n in (7, 7, 8, None)
    ]
    valid_rows = (
        assign_ids(
            [make_quote(), make_quote(price="12"), make_quote(prazo_dias_merc_termo="")]
        )
        if with_keyed
        else []
    )
    with warehouse.transaction() as transaction:
        import_stage(
            transaction, make_df(spark, null_key_rows + valid_rows + valid_rows)
        )
    with stopped_at_commit():
        versions.initialize_current_quotes(warehouse)
    versions.initialize_current_quotes(warehouse)
    warehouse.free_own_folders()
    assert_same_rows(warehouse.read(versions.NULL_KEY_STAGED_QUOTES), null_key_rows)
    assert_same_rows(
        warehouse.read(versions.CURRENT_QUOTES),
        [row | {"action": "unchanged"} for row in valid_rows[1:]],
    )

    seed_stage(warehouse, make_quote())
    versions.initialize_current_quotes(warehouse)
    assert warehouse.read(versions.NULL_KEY_STAGED_QUOTES).isEmpty()
