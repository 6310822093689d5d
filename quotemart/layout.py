"""The fixed-width layout of a quote record."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """How a field's raw text is parsed."""

    TEXT = "text"
    NUMBER = "digits"
    PRICE = "digits in cents"
    WHOLE = "digits in cents, with the cents cut off"
    DATE = "yyyyMMdd"


@dataclass(frozen=True)
class Field:
    """A field in a fixed-width record. `start` is a 1-based character position."""

    name: str
    start: int
    width: int
    kind: FieldType
    required: bool = False

    @property
    def sql_type(self) -> str:
        if self.kind is FieldType.PRICE:
            return f"decimal({self.width},2)"
        return {FieldType.TEXT: "string", FieldType.DATE: "date"}.get(
            self.kind, "bigint"
        )


# The fields of the exchange's historical-quotes file, in file order.
QUOTE_LAYOUT = (
    Field("tipo_registro", 1, 2, FieldType.NUMBER),
    Field("data_pregao", 3, 8, FieldType.DATE),
    Field("cod_bdi", 11, 2, FieldType.NUMBER, required=True),
    Field("cod_negociacao", 13, 12, FieldType.TEXT),
    Field("tipo_mercado", 25, 3, FieldType.NUMBER),
    Field("nome_empresa", 28, 12, FieldType.TEXT),
    Field("especificacao_papel", 40, 10, FieldType.TEXT),
    Field("prazo_dias_merc_termo", 50, 3, FieldType.TEXT),
    Field("moeda_referencia", 53, 4, FieldType.TEXT),
    Field("preco_abertura", 57, 13, FieldType.PRICE),
    Field("preco_maximo", 70, 13, FieldType.PRICE),
    Field("preco_minimo", 83, 13, FieldType.PRICE),
    Field("preco_medio", 96, 13, FieldType.PRICE),
    Field("preco_ultimo_negocio", 109, 13, FieldType.PRICE),
    Field("preco_melhor_oferta_compra", 122, 13, FieldType.PRICE),
    Field("preco_melhor_oferta_venda", 135, 13, FieldType.PRICE),
    Field("numero_negocios", 148, 5, FieldType.NUMBER, required=True),
    Field("quantidade_papeis_negociados", 153, 18, FieldType.NUMBER, required=True),
    Field("volume_total_negociado", 171, 18, FieldType.WHOLE, required=True),
    Field("preco_exercicio", 189, 13, FieldType.PRICE),
    Field("indicador_correcao_precos", 202, 1, FieldType.TEXT),
    Field("data_vencimento", 203, 8, FieldType.TEXT),
    Field("fator_cotacao", 211, 7, FieldType.NUMBER, required=True),
    Field("preco_exercicio_pontos", 218, 13, FieldType.WHOLE, required=True),
    Field("cod_isin", 231, 12, FieldType.TEXT),
    Field("num_distribuicao_papel", 243, 3, FieldType.NUMBER, required=True),
)

RECORD_LENGTH = sum(field.width for field in QUOTE_LAYOUT)
QUOTE_FIELDS = tuple(field.name for field in QUOTE_LAYOUT)
TEXT_FIELDS = tuple(
    field.name for field in QUOTE_LAYOUT if field.kind is FieldType.TEXT
)
