"""Reference implementations of the queries in DuckDB SQL over a dataset's tables.

These favor clarity and correctness over performance. A `$name` placeholder expands to the contents
of `name.sql` or to one of the SQL fragments below.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files
from string import Template

from quotemart.functions.codes import CATEGORY_LABELS, MARKET_LABELS
from quotemart.layout import QUOTE_FIELDS, QUOTE_LAYOUT, TEXT_FIELDS
from quotemart.schema import QUOTE_KEY


def _build_values_clause(rows: Iterable[tuple]) -> str:
    return "VALUES " + ", ".join(map(repr, rows))


_SQL_FRAGMENTS = {
    "quote_fields": ", ".join(QUOTE_FIELDS),
    "text_fields": ", ".join(TEXT_FIELDS),
    "quote_key": ", ".join(QUOTE_KEY),
    "longest_text": f"greatest({', '.join(f'length({field})' for field in TEXT_FIELDS)})",
    "quote_layout": _build_values_clause(
        (f.name, f.start, f.width, f.kind.name, f.required) for f in QUOTE_LAYOUT
    ),
    "market_labels": _build_values_clause(MARKET_LABELS.items()),
    "category_labels": _build_values_clause(CATEGORY_LABELS.items()),
}


def statement(name: str) -> str:
    """Render the `name.sql` template, expanding placeholders recursively."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    substitutions = {
        key: _SQL_FRAGMENTS.get(key) or statement(key)
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
