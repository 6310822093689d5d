"""Parse and validate fixed-width records using only built-in Spark expressions.

Every function reads the record from a column named `line`. Positions are measured in code points.
The expressions are SQL strings because building them through the Column API for 26 fields takes
longer than running them on a day's quotes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemart.functions.dates import compact_date_sql
from quotemart.layout import QUOTE_LAYOUT, Field, FieldType

Layout = Sequence[Field]

_PADDING = " \t"


def _substring_sql(field: Field) -> str:
    return f"substring(line, {field.start}, {field.width})"


def _trim_to_null_sql(expr: str) -> str:
    return f"nullif(btrim({expr}, '{_PADDING}'), '')"


def _cast_field_sql(field: Field, expr: str) -> str:
    bigint_sql = f"try_cast({expr} AS bigint)"
    return {
        FieldType.TEXT: expr,
        FieldType.NUMBER: bigint_sql,
        FieldType.PRICE: f"CAST(CAST({bigint_sql} AS decimal({field.width},0)) * 0.01BD AS {field.sql_type})",
        FieldType.WHOLE: f"{bigint_sql} div 100",
        FieldType.DATE: compact_date_sql(expr),
    }[field.kind]


def _project_fields(
    df: DataFrame, layout: Layout, field_sql: Callable[[Field], str]
) -> DataFrame:
    replaced_columns = {"line", *(field.name for field in layout)}
    passthrough_columns = (
        f"`{column}`" for column in df.columns if column not in replaced_columns
    )
    return df.selectExpr(
        *passthrough_columns,
        *(f"{field_sql(field)} AS {field.name}" for field in layout),
    )


def extract_fields(records: DataFrame, layout: Layout = QUOTE_LAYOUT) -> DataFrame:
    """Replace `line` with one column of raw text per field."""

    # Indexing by code point scans the line from the start. ASCII lines can be sliced by byte offset instead.
    def extract_field_sql(field: Field) -> str:
        return f"IF(_is_ascii, string(substring(_bytes, {field.start}, {field.width})), {_substring_sql(field)})"

    encoded = records.selectExpr(
        "*", "length(line) = octet_length(line) AS _is_ascii", "binary(line) AS _bytes"
    )
    return _project_fields(encoded, layout, extract_field_sql).drop(
        "_is_ascii", "_bytes"
    )


def clean_fields(df: DataFrame, layout: Layout = QUOTE_LAYOUT) -> DataFrame:
    """Trim spaces and tabs from raw fields and convert empty strings to null."""
    return _project_fields(df, layout, lambda field: _trim_to_null_sql(field.name))


def cast_fields(df: DataFrame, layout: Layout = QUOTE_LAYOUT) -> DataFrame:
    """Cast the fields of valid records to their types. Numbers may be padded and are never cast via float."""
    return _project_fields(df, layout, lambda field: _cast_field_sql(field, field.name))


def parse_records(records: DataFrame, layout: Layout = QUOTE_LAYOUT) -> DataFrame:
    """Replace `line` with typed fields. The records must be valid; see `is_valid_record`."""
    # The single-row generator forces codegen to start a new method. Fusing validation, extraction and
    # casting exceeds the JVM's 8,000-byte JIT limit, so the method would run interpreted at half the speed.
    raw_fields = extract_fields(records, layout).selectExpr("inline(array(struct(*)))")
    text_fields = [field for field in layout if field.kind is FieldType.TEXT]
    return cast_fields(clean_fields(raw_fields, text_fields), layout)


def raw_field_sql(name: str, layout: Layout = QUOTE_LAYOUT) -> str:
    """Return a SQL expression that extracts the raw text of one field from `line`."""
    return next(_substring_sql(field) for field in layout if field.name == name)


def is_blank_line() -> Column:
    """Check whether `line` contains only spaces and tabs."""
    return ~col("line").rlike(f"[^{_PADDING}]")


def _all_digits_sql(fields: Layout) -> str:
    """Return a SQL predicate that checks the fields contain only digits, without extracting them from `line`."""
    pattern, position = "(?s)^", 1
    for field in fields:
        pattern += f".{{{field.start - position}}}[0-9]{{{field.width}}}"
        position = field.start + field.width
    return f"line RLIKE '{pattern}'"


def _padded_digits_sql(fields: Layout) -> str:
    """Return a SQL predicate that checks each field contains padded digits, or is blank and optional.

    The fields are concatenated and matched by a single regex. A delimiter inside a field makes the
    delimiter count too high, so the match fails.
    """
    concat_args = ", ".join(f"{_substring_sql(field)}, ';'" for field in fields)
    pattern = "".join(
        f"[{_PADDING}]*+[0-9]{'+' if field.required else '*'}[{_PADDING}]*;"
        for field in fields
    )
    return rf"concat({concat_args}) RLIKE r'\A{pattern}\z'"


def is_valid_record(layout: Layout = QUOTE_LAYOUT) -> Column:
    """Check that no required field is blank and every non-blank field is valid for its type.

    Nearly all records take the all-digits fast path. Only the rest have each numeric field extracted.
    """
    numeric_fields = [field for field in layout if field.kind is not FieldType.TEXT]
    checks = [
        f"({_all_digits_sql(numeric_fields)} OR {_padded_digits_sql(numeric_fields)})"
    ]
    for field in layout:
        is_blank = f"btrim({_substring_sql(field)}, '{_PADDING}') = ''"
        if field.kind is FieldType.DATE:
            checks.append(
                f"(({compact_date_sql(_substring_sql(field))}) IS NOT NULL OR {is_blank})"
            )
        elif field.kind is FieldType.TEXT and field.required:
            checks.append(f"NOT {is_blank}")
    return F.expr(" AND ".join(checks))


def find_field_problems(records: DataFrame, layout: Layout = QUOTE_LAYOUT) -> DataFrame:
    """Return one row per invalid field, replacing `line` with `field`, `problem` and `raw_value`."""
    passthrough_columns = [column for column in records.columns if column != "line"]
    field_specs = ", ".join(
        f"('{f.name}', {f.start}, {f.width}, '{f.kind.name}', {f.required})"
        for f in layout
    )
    problem_sql = f"""
        CASE WHEN raw_value IS NULL THEN IF(required, 'missing', NULL)
             WHEN kind = 'DATE' THEN IF(({compact_date_sql("raw_value")}) IS NULL, 'not_a_date', NULL)
             WHEN kind <> 'TEXT' AND raw_value RLIKE '[^0-9]' THEN 'not_digits' END
    """
    return (
        records.filter(~is_valid_record(layout))
        .selectExpr(
            "*",
            f"inline(array({field_specs})) AS (field, start, width, kind, required)",
        )
        .withColumn(
            "raw_value", F.expr(_trim_to_null_sql("substring(line, start, width)"))
        )
        .selectExpr(
            *passthrough_columns, "field", f"{problem_sql} AS problem", "raw_value"
        )
        .filter("problem IS NOT NULL")
    )
