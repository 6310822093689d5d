"""Table definitions for the staging table and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.layout import QUOTE_LAYOUT

ID = "id_pregao"
DATE = "data_pregao"
TICKER = "cod_negociacao"
MARKET = "tipo_mercado"
CATEGORY = "cod_bdi"
COMPANY = "nome_empresa"
SHARE_CLASS = "especificacao_papel"
TERM = "prazo_dias_merc_termo"
OPEN = "preco_abertura"
HIGH = "preco_maximo"
LOW = "preco_minimo"
AVERAGE = "preco_medio"
CLOSE = "preco_ultimo_negocio"
BID = "preco_melhor_oferta_compra"
ASK = "preco_melhor_oferta_venda"
TRADES = "numero_negocios"
VOLUME = "volume_total_negociado"
STRIKE = "preco_exercicio"
EXPIRY = "data_vencimento"
QUOTE_FACTOR = "fator_cotacao"
ISIN = "cod_isin"
DISTRIBUTION = "num_distribuicao_papel"

# Natural key of a quote. Only the forward term is nullable.
QUOTE_KEY = (DATE, TICKER, MARKET, TERM)
# A staged row is loaded into the fact table only if all of these keys are non-null.
DIMENSION_KEYS = (CATEGORY, MARKET, TICKER, SHARE_CLASS)
# Sort key that puts parsed batch rows in the order they were sent.
BATCH_ORDER = ("batch_id", "row_no")

MAX_TEXT_LENGTH = 255
CALENDAR_START = date(2018, 1, 1)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and key.

    If `by_year_of` is set, the table is partitioned by the year of that date column, so each year
    can be read or overwritten independently.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    by_year_of: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **column_types: str) -> Table:
        """Return a definition of the same table with extra columns, which are null in rows written without them."""
        return replace(self, columns={**self.columns, **column_types})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


QUOTE_COLUMNS = {field.name: field.sql_type for field in QUOTE_LAYOUT}
BATCH_COLUMNS = {**dict.fromkeys(BATCH_ORDER, "bigint"), **QUOTE_COLUMNS}

STAGE = Table("stage", {ID: "bigint", **QUOTE_COLUMNS}, key=(ID,), by_year_of=DATE)


def get_stage_column_types(*names: str) -> dict[str, str]:
    """Map the given column names to their types in the staging table."""
    return {name: STAGE.columns[name] for name in names}


CALENDAR = Table(
    "dim_calendar",
    {"date": "date", "year": "int", "quarter": "int", "month": "int", "day": "int"},
    key=("date",),
)
MARKETS = Table(
    "dim_tipo_mercado", {MARKET: "bigint", "desc_tipo_mercado": "string"}, key=(MARKET,)
)
CATEGORIES = Table(
    "dim_cod_bdi", {CATEGORY: "bigint", "desc_cod_bdi": "string"}, key=(CATEGORY,)
)
COMPANIES = Table(
    "dim_empresas", get_stage_column_types(TICKER, COMPANY), key=(TICKER,)
)
CLASSES = Table(
    "dim_papeis",
    get_stage_column_types(SHARE_CLASS, DISTRIBUTION, ISIN),
    key=(SHARE_CLASS,),
)

_MEASURES = (
    BID,
    ASK,
    "moeda_referencia",
    TRADES,
    OPEN,
    HIGH,
    AVERAGE,
    LOW,
    CLOSE,
    "tipo_registro",
    VOLUME,
)
FACT = Table(
    "fato_pregao",
    get_stage_column_types(ID, *DIMENSION_KEYS, DATE, *_MEASURES),
    key=(ID,),
    by_year_of=DATE,
)

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {
    TICKER: COMPANIES,
    SHARE_CLASS: CLASSES,
    CATEGORY: CATEGORIES,
    MARKET: MARKETS,
    DATE: CALENDAR,
}
STAR_TABLES = (*FOREIGN_KEYS.values(), FACT)
