"""Expose the staging table, star schema and reports under stable view names for SQL-only sessions.

A single script, `tables.sql`, is written to the warehouse. It needs neither this package nor a metastore:

    spark-sql -i mart/tables.sql -e "SELECT count(*) FROM fato_pregao WHERE trade_year = 2023"

The script is static and resolves the latest commit at run time. Its views therefore reflect every append
and published rebuild, share one snapshot, and never expose a rejected or uncommitted version.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quotemart.plans.staging import materialize_external_stage
from quotemart.schema import CALENDAR, STAGE, STAR_TABLES, VOLUME, Table
from quotemart.sources.files import Folder, escape_glob
from quotemart.sources.warehouse import YEAR_COLUMN, Warehouse

SCRIPT_FILENAME = "tables.sql"
PUBLISHED_TABLES = (STAGE, *STAR_TABLES)

_FOLDERS_TYPE = "map<string, map<string, int>>"
_STATEMENT_TERMINATOR = ";\n"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _generate_view_ddl(root: str, table: Table) -> Iterator[str]:
    """Yield SQL that creates a view over the table's published folders, or an empty view if it has none."""
    columns = (
        {**table.columns, YEAR_COLUMN: "int"} if table.by_year_of else table.columns
    )
    view = f"CREATE OR REPLACE TEMPORARY VIEW {table.name}"
    folders = f"map_keys(published['{table.name}'])"
    nulls = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    schema_ddl = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
    options = f"basePath {_quoted(f'{root}/{table.name}')}, ignoreInvalidPartitionPaths 'true'"
    ddl_prefix = f"{view} ({schema_ddl}) USING parquet OPTIONS ({options}, path {_quoted(escape_glob(root))[:-1]}/{{"
    prefix, suffix, empty_view = map(
        _quoted, (ddl_prefix, "}')", f"{view} AS SELECT {nulls} WHERE false")
    )
    yield f"""SET VAR definition = CASE
    WHEN exists({folders}, folder -> folder LIKE '%:/%') THEN raise_error('Publish {table.name} again')
    WHEN size({folders}) > 0 THEN {prefix} || array_join({folders}, ',') || {suffix}
    ELSE {empty_view} END"""
    yield "EXECUTE IMMEDIATE definition"


def _build_sql_script(root: str) -> str:
    commits_glob = _quoted(f"{escape_glob(root)}/_versions/*.json")
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW warehouse_commits (folders {_FOLDERS_TYPE})"
        f" USING json OPTIONS (multiLine 'true', path {commits_glob})",
        f"DECLARE OR REPLACE VARIABLE published {_FOLDERS_TYPE}",
        "DECLARE OR REPLACE VARIABLE definition string",
        "SET VAR published = (SELECT max_by(folders, int(regexp_extract(file, '([0-9]+).json$')))"
        " FROM (SELECT folders, input_file_name() AS file FROM warehouse_commits))",
        *(
            statement
            for table in PUBLISHED_TABLES
            for statement in _generate_view_ddl(root, table)
        ),
    ]
    return _STATEMENT_TERMINATOR.join(
        [
            *statements,
            files(__package__).joinpath("report_views.sql").read_text(encoding="utf-8"),
        ]
    )


def publish_views(warehouse: Warehouse) -> None:
    """Copy external tables into the warehouse, partitioned by year, then write the SQL script if it is missing."""
    with warehouse.transaction() as transaction:
        transaction.marks["published_names"] = len(PUBLISHED_TABLES)
        if transaction.is_attached(STAGE):
            materialize_external_stage(transaction)
        for table in filter(transaction.is_attached, STAR_TABLES):
            transaction.replace(table, transaction.read(table))
    folder = Folder(warehouse.spark, warehouse.root)
    if not folder.contains(SCRIPT_FILENAME):
        folder.create_text(SCRIPT_FILENAME, _build_sql_script(folder.qualified()))


def register_published_views(spark: SparkSession, root: str) -> None:
    """Run the warehouse's SQL script in a session, like `spark-sql -i`. Call again to pick up later commits."""
    for statement in filter(
        None,
        Folder(spark, root).read_text(SCRIPT_FILENAME).split(_STATEMENT_TERMINATOR),
    ):
        spark.sql(statement)


def summarize_published_tables(spark: SparkSession) -> DataFrame:
    """Return row counts and total volume per table and year. The published views must already be registered."""

    def build_summary_query(table: Table) -> str:
        year = (
            "year(date)" if table is CALENDAR else f"year({table.by_year_of or 'NULL'})"
        )
        volume = f"coalesce({VOLUME}, 0)" if VOLUME in table.columns else "NULL"
        totals = (
            f"count(*) AS n_rows, sum(CAST({volume} AS decimal(28,0))) AS total_volume"
        )
        return f"SELECT '{table.name}' AS table_name, {year} AS year, {totals} FROM {table.name} GROUP BY 2"

    return spark.sql(" UNION ALL ".join(map(build_summary_query, PUBLISHED_TABLES)))
