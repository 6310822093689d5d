"""Format multimodal conversations for training using only built-in DataFrame functions.

Each turn is rendered as `<s>role<|text|>content</s>`, with content parts separated by newlines. Text
is included inline, while images, audio and documents become placeholders such as `<|image|>`. The
n-th placeholder in the formatted text corresponds to the n-th attachment.

Control strings in a text or role are escaped by inserting a backslash after their first character,
even if they are already escaped. Escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from quotemart.llm.columns import null_to_empty

PARTS_DDL = "array<struct<type:string,text:string,uri:string,width:int,height:int,millis:int,pages:int>>"

TURN_START = "<s>"
ROLE_END = "<|text|>"
TURN_END = "</s>"
# Chat template delimiters, plus the instruction markers that many tokenizers treat as special tokens.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|", "[INST]", "[/INST]")

_OVERHEAD_TOKENS_PER_TURN = 4
_TEXT_TOKEN_PATTERN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"


def _control_start_pattern(backslashes: str) -> str:
    return (
        "("
        + "|".join(
            f"{re.escape(s[0])}(?={backslashes}{re.escape(s[1:])})"
            for s in CONTROL_STRINGS
        )
        + ")"
    )


def escape(text: Column | str) -> Column:
    return regexp_replace(null_to_empty(text), _control_start_pattern(r"\\*"), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(r"\\+") + r"\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into its rendered text (`piece`), `type`, `uri` and estimated `n_tokens`.

    Subclass this to match a model's encoders. An attachment of unknown size counts as one token.
    """

    patch_pixels: int = 28
    millis_per_token: int = 40
    tokens_per_page: int = 750

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown types and null parts are treated as text."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape a text part and estimate its tokens by counting words, numbers and symbols."""
        n_tokens = regexp_count(null_to_empty(part["text"]), lit(_TEXT_TOKEN_PATTERN))
        return self.flat(escape(part["text"]), "text", lit(None), n_tokens)

    def visit_image(self, part: Column) -> Column:
        n_patches = ceil(part["width"] / self.patch_pixels) * ceil(
            part["height"] / self.patch_pixels
        )
        return self.placeholder("image", part, n_patches)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["millis"] / self.millis_per_token)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        return self.flat(
            lit(f"<|{part_type}|>"), part_type, part["uri"], greatest(n_tokens, lit(1))
        )

    @staticmethod
    def flat(text: Column, part_type: str, uri: Column, n_tokens: Column) -> Column:
        return struct(
            text.alias("piece"),
            lit(part_type).alias("type"),
            uri.cast("string").alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(PARTS_DDL)


def _flatten_turns(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    def build_part_metadata(flat_part: Column, position: Column) -> Column:
        fields = (flat_part[name].alias(name) for name in ("type", "uri", "n_tokens"))
        return struct("turn", position.alias("part"), *fields)

    parts = coalesce("parts", array())
    flat_parts = turns.select(
        "conv_id", "turn", "role", transform(parts, visitor.visit).alias("flat")
    )
    return flat_parts.select(
        "conv_id",
        "turn",
        "role",
        concat(lit(TURN_START), escape("role"), lit(ROLE_END)).alias("header"),
        array_join("flat.piece", "\n").alias("content"),
        F.filter(
            transform("flat", build_part_metadata), lambda part: part["type"] != "text"
        ).alias("attachments"),
        aggregate(
            "flat.n_tokens",
            lit(_OVERHEAD_TOKENS_PER_TURN).cast("long"),
            lambda acc, x: acc + x,
        ).alias("n_tokens"),
    )


def _collect_ordered(value: Column, order_col: str) -> Column:
    """Collect non-null values into an array sorted by `order_col`."""
    entry = when(value.isNotNull(), struct(order_col, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, and `parts` matching `PARTS_DDL`) into one row per segment.

    Conversations are split every `segment_turns` turn numbers to distribute very long ones across
    rows and tasks. Concatenating the segments in order gives the full conversation. The output has
    `conv_id`, `segment`, `formatted`, `loss_spans` (zero-based `start` and `length`, in code points,
    of the content of each `loss_role` turn), `attachments` (`turn`, `part`, `type`, `uri`, `n_tokens`)
    and `n_tokens`, which includes attachment tokens.

    Null roles, texts and part arrays are treated as empty, and text is never truncated. Null turn
    numbers sort first, and null IDs are grouped into one conversation. Turns with the same number,
    including duplicates, are all kept and ordered by role and content. Other columns are ignored.
    Empty input produces empty output.
    """
    flat_turns = _flatten_turns(turns, visitor).withColumn(
        "segment", expr(f"turn div {segment_turns}")
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "content", "attachments")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat("header", "content", lit(TURN_END))
    start = col("end") - len(TURN_END) - length("content")
    loss_span = when(
        col("role") == loss_role,
        struct(start.alias("start"), length("content").alias("length")),
    )
    return (
        flat_turns.withColumn("end", F.sum(length(rendered)).over(cumulative_window))
        .groupBy("conv_id", "segment")
        .agg(
            array_join(_collect_ordered(rendered, "end"), "").alias("formatted"),
            _collect_ordered(loss_span, "end").alias("loss_spans"),
            flatten(_collect_ordered(col("attachments"), "end")).alias("attachments"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array with the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from formatted segments for validation against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` covers
    the unescaped text in the loss spans. Segments are parsed independently, but partial SHA-256 digests
    cannot be combined, so unlike formatting, this requires each conversation to fit in a single task.
    """
    turn_lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substr("formatted", span["start"] + 1, span["length"])),
    )
    parsed_segments = segments.withColumn("turns", parse_turns("formatted")).select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        array_join(turn_lines, "").alias("transcript"),
        array_join(loss_texts, "").alias("loss_text"),
        length("formatted").alias("formatted_chars"),
    )
    return parsed_segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(array_join(_collect_ordered(col("transcript"), "segment"), ""), 256).alias(
            "turns_sha256"
        ),
        F.sum(length("loss_text")).alias("loss_chars"),
        sha2(array_join(_collect_ordered(col("loss_text"), "segment"), ""), 256).alias(
            "loss_sha256"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
