"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import lit

from quotemart.llm.chat import (
    CONTROL_STRINGS,
    PARTS_DDL,
    PartVisitor,
    compute_conversation_digests,
    escape,
    format_conversations,
    parse_turns,
    text_parts,
    unescape,
)
from quotemart.llm.tables import CONVERSATIONS
from tests.llm.corpus import get_executed_plan, with_conflicting_columns


def create_text_turns_df(spark, rows):
    return spark.createDataFrame(rows, CONVERSATIONS.ddl).withColumn(
        "parts", text_parts("text")
    )


def create_typed_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_DDL}"
    )


def generate_adversarial_texts(count):
    rng = Random(3)
    fragments = [
        *CONTROL_STRINGS,
        *"<[\\\\|/s>$\n😀",
        "INST]",
        "s>",
        "text|>",
        "<|image|>",
        "$1",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(count)]


def test_formats_parts_as_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare <|image|>"},
        {"type": "image", "uri": "made-up://cat", "width": 57, "height": 28},
        {"type": "audio", "uri": "made-up://purr", "millis": 1001},
    ]
    assistant_parts = [
        {"type": "document", "uri": "made-up://paper", "pages": 2},
        {"type": "image"},
        None,
    ]
    turns = create_typed_turns_df(
        spark,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == (
        "<s>user<|text|>Compare <\\|image|>\n<|image|>\n<|audio|></s>"
        "<s>assistant<|text|><|document|>\n<|image|>\n</s>"
        "<s>user<|text|></s>"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, 1, "image", "made-up://cat", 3),
        (0, 2, "audio", "made-up://purr", 26),
        (1, 0, "document", "made-up://paper", 1500),
        (1, 1, "image", None, 1),
    ]
    assert row.n_tokens == 3 * 4 + 6 + 3 + 26 + 1500 + 1
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<|document|>\n<|image|>\n"]


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("image", part, lit(576))

    turns = create_typed_turns_df(spark, [(1, 0, "user", [{"type": "image"}])])
    assert (
        format_conversations(turns, FixedImageTokensVisitor()).first().n_tokens == 580
    )


def test_escapes_all_control_strings_and_round_trips(spark):
    texts = spark.createDataFrame(
        [(text,) for text in [*generate_adversarial_texts(3000), "a[i] < b\\n"]],
        "text string",
    )
    rows = texts.select("text", escape("text"), unescape(escape("text"))).collect()
    for text, escaped, unescaped in rows:
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
    assert rows[-1][0] == rows[-1][1]


def test_long_adversarial_conversation_round_trips_through_segments(spark):
    texts = [*generate_adversarial_texts(199), "long 😀" * 100_000]
    turns = [
        (["user", "assistant", "<s>tool<"][n % 3], text) for n, text in enumerate(texts)
    ]
    rows = [(4, n, *turn) for n, turn in enumerate(turns)][::-1]
    segments = format_conversations(create_text_turns_df(spark, rows), segment_turns=64)
    parsed = segments.orderBy("segment").select(parse_turns("formatted")).collect()
    assert [len(segment) for (segment,) in parsed] == [64, 64, 64, 8]
    assert [tuple(turn) for (segment,) in parsed for turn in segment] == turns

    (digests,) = compute_conversation_digests(segments).collect()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert (
        digests.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
    )
    assert (digests.loss_chars, digests.loss_sha256) == (
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    segments = format_conversations(
        with_conflicting_columns(
            create_text_turns_df(spark, rows), "flat", "segment", "end"
        )
    )
    assert [row.formatted for row in segments.orderBy("segment").collect()] == [
        "<s><|text|></s>",
        "<s>user<|text|>a</s><s>user<|text|>a</s><s>user<|text|>b</s>",
    ]
    (digests,) = compute_conversation_digests(segments).collect()
    assert (digests.conv_id, digests.n_turns, digests.loss_sha256) == (
        None,
        4,
        sha256().hexdigest(),
    )


def test_formatting_uses_one_shuffle_and_handles_empty_input(spark):
    segments = format_conversations(create_text_turns_df(spark, []))
    assert get_executed_plan(segments).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(segments)
    assert compute_conversation_digests(segments).count() == 0
