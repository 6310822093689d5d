from pathlib import Path
from types import SimpleNamespace

import pytest

from quotemart.plans.compaction import compact_stage
from quotemart.schema import COMPANIES, STAGE
from quotemart.scratch import (
    frees_scratch,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from quotemart.sources.merge import insert_new, upsert
from quotemart.sources.warehouse import Warehouse
from tests.support.build import make_df, assign_ids, make_quote, write_dataset
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopped_at_commit

QUOTES = assign_ids(
    [make_quote(on="2020-12-31"), make_quote(on="2021-01-01"), make_quote(on=None)]
)


def names(spark, **names_by_ticker):
    return make_df(
        spark,
        [
            make_quote(ticker, nome_empresa=name)
            for ticker, name in names_by_ticker.items()
        ],
        COMPANIES,
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(STAGE).dtypes == list(STAGE.columns.items())
    assert warehouse.read(STAGE).isEmpty()


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    root = str(tmp_path / "with space")
    transaction = Warehouse(spark, root).begin()
    transaction.append(STAGE, make_df(spark, QUOTES).select(*sorted(STAGE.columns)))
    transaction.append(COMPANIES, names(spark, A="ALFA"))
    reader = Warehouse(spark.newSession(), root)
    assert reader.read(STAGE).isEmpty() and reader.read(COMPANIES).isEmpty()
    transaction.commit()
    assert_same_rows(reader.read(STAGE), QUOTES)
    assert collect_tuples(reader.read(COMPANIES)) == [("A", "ALFA")]


def test_failed_transaction_is_not_committed(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.append(COMPANIES, names(spark, A="ALFA"))
        raise ZeroDivisionError
    assert warehouse.latest_version() == 0


def test_previous_versions_remain_readable(warehouse):
    for version in range(1, 11):
        with warehouse.transaction() as transaction:
            transaction.marks["number"] = version
        assert warehouse.latest_version() == version
    assert warehouse.begin(4).marks == {"number": 4}


def test_second_concurrent_commit_is_rejected(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.marks["writer"], second_txn.marks["writer"] = 1, 2
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert warehouse.begin().marks == {"writer": 1}


def test_replacing_year_partition_preserves_other_partition_files(spark, warehouse):
    transaction = warehouse.begin()
    transaction.append(STAGE, make_df(spark, QUOTES))
    other_files = {
        path for path in transaction.read(STAGE).inputFiles() if "=2021" not in path
    }
    new_rows = assign_ids([make_quote("NEW3", "2021-05-05")], 3)
    transaction.replace(STAGE, make_df(spark, new_rows), years=[2021])
    assert_same_rows(transaction.read(STAGE), [QUOTES[0], QUOTES[2], *new_rows])
    assert len(other_files) == 2 and other_files < set(
        transaction.read(STAGE).inputFiles()
    )


def test_replacing_year_does_not_modify_attached_files(spark, warehouse, tmp_path):
    path = f"{write_dataset(tmp_path, stage_quotes=QUOTES)}/stage_quotes.parquet"
    with warehouse.transaction() as transaction:
        transaction.attach(STAGE, path)
        transaction.replace(STAGE, STAGE.empty(spark), years=[2021])
    assert_same_rows(warehouse.read(STAGE), [QUOTES[0], QUOTES[2]])
    assert_same_rows(spark.read.parquet(path), QUOTES)


def test_insert_new_keeps_existing_rows_and_upsert_overwrites_them(spark, warehouse):
    transaction = warehouse.begin()
    incoming_df = names(spark, B="BETA", C="GAMA")
    transaction.append(COMPANIES, names(spark, A="ALFA", B=None))
    assert [insert_new(transaction, COMPANIES, incoming_df) for _ in range(2)] == [1, 0]
    assert dict(collect_tuples(transaction.read(COMPANIES))) == {
        "A": "ALFA",
        "B": None,
        "C": "GAMA",
    }
    upsert(transaction, COMPANIES, incoming_df)
    assert sorted(collect_tuples(transaction.read(COMPANIES))) == [
        ("A", "ALFA"),
        ("B", "BETA"),
        ("C", "GAMA"),
    ]


def test_compaction_is_idempotent_and_only_owning_run_deletes_unused_folders(
    spark, warehouse
):
    quotes = assign_ids(
        [make_quote(), make_quote(), make_quote(), make_quote(on="2022-01-03")]
    )
    for row in quotes:
        with warehouse.transaction() as transaction:
            transaction.append(STAGE, make_df(spark, [row]))
    with stopped_at_commit():
        compact_stage(warehouse, rows_per_file=2)
    for _ in range(2):
        compact_stage(warehouse, rows_per_file=2)
        assert (
            warehouse.latest_version() == 5
            and len(warehouse.read(STAGE).inputFiles()) == 3
        )
    assert len(warehouse.unused_folders(keep_versions=2)) == 1

    Warehouse(spark, warehouse.root).free_own_folders()
    assert [Path(folder).is_dir() for folder in warehouse.unused_folders()] == [
        True
    ] * 4
    warehouse.free_own_folders()
    assert warehouse.unused_folders() == []
    assert_same_rows(warehouse.read(STAGE), quotes)


def test_job_keeps_only_scratch_tables_referenced_by_result(spark):
    @frees_scratch
    def run_job():
        return materialize(materialize(spark.range(3))).filter("id > 0")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert (
            run_job().count() == 2
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(outer_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "table")
