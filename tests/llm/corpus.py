"""Synthetic texts and tables for the corpus tests."""

from __future__ import annotations

from random import Random

from quotemart.llm.tables import DOCUMENTS

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri mo ta shi ne ku wa".split(),
    "lo": "lo bé que dú ção nha vel gri".split(),
    "zh": "жи до ва ск ны пр ед ум".split(),
}

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row id key digest size run number position _salt _range text_hash found leaks lines kept".split()


def generate_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def create_documents_df(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from tuples of id, text and optionally language and source."""
    padded_rows = [
        (*row, *[None] * (len(DOCUMENTS.columns) - len(row))) for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, n_partitions), DOCUMENTS.ddl
    )


def with_conflicting_columns(df, *extra_names: str):
    conflicting_columns = (
        f"map('made', 'up') AS `{name}`"
        for name in (*CONFLICTING_COLUMN_NAMES, "a.b", *extra_names)
    )
    return df.selectExpr("*", *conflicting_columns)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
