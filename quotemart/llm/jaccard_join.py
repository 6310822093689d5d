"""Near-duplicate detection using an exact Jaccard self-join on word shingles with PartEnum signatures.

1. Deduplicate identical texts and prune sets that share too few shingles with the rest of the corpus.
2. Generate signatures for the remaining sets. Sets that share one of their rarer signatures are candidates.
3. Verify each candidate against its anchor, the most typical set it shares a signature with.
   This resolves a large group of near duplicates in time linear in its size.
4. Verify the remaining candidates (same signature, different labels) in tiles of bounded size.

Every step preserves connectivity, and none materializes all pairs within a group. Shingles are
compared by 64-bit hash. Per-signature aggregates are materialized before they are joined back,
because adaptive query execution can only then split a skewed signature across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from quotemart.llm.columns import (
    doc_id_sort_key,
    null_to_empty,
    pack_rows,
    packed_row_hash,
    unpack,
)
from quotemart.llm.partenum import Similarity, generate_signatures
from quotemart.llm.tasks import map_bytes, sorted_distinct
from quotemart.operators.components import connected_components
from quotemart.operators.joins import lookup
from quotemart.operators.sieve import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from quotemart.scratch import frees_scratch, materialize
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of sets on each side of a tile. Tiles hold fewer sets when the sets are large.
SETS_PER_TILE = 512
_TILE_SET_SIZE = 1024
_COLUMNS_PER_PRODUCT = 4096


def _text_keys() -> dict[str, Column]:
    """Return a digest that identifies the text and a cheaper hash for prefiltering."""
    return {
        "digest": unhex(sha2(null_to_empty("text"), 256)),
        "text_hash": xxhash64(null_to_empty("text")),
    }


def _sketch_texts(similarity: Similarity, texts: Iterable[bytes]) -> Iterator[tuple]:
    """Yield each text's shingle count, hash prefix, and the most unshared prefix hashes that still allow a match.

    A prefix holds all but `min_overlap` of a set's elements in hash order, plus an extension.
    The prefixes of two matching sets overlap by at least the smaller of their two extensions.
    """

    def prefix_extension(size: int) -> int:
        return min(size // 16 + 12, similarity.min_overlap(size))

    for text in texts:
        shingles = similarity.shingles(text)
        size = len(shingles)
        prefix_len = size - similarity.min_overlap(size) + prefix_extension(size)
        yield size, shingles[:prefix_len].view(np.int64), prefix_len - prefix_extension(
            similarity.min_overlap(size)
        )


@frees_scratch
def _prefilter_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's text keys, `n_shingles` and `isolated`, set if it can only match exact duplicates."""
    sketch = map_bytes(
        partial(_sketch_texts, similarity),
        "text",
        "n_shingles long, shown array<long>, max_private long",
    )
    keyed = docs.select("doc_id", "text").withColumns(
        {**_text_keys(), "profile": sketch}
    )
    sketches = materialize(keyed.select("doc_id", "digest", "text_hash", "profile.*"))
    unshared_counts = (
        sketches.select("text_hash", explode("shown").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("other"))
        .filter("text_hash = other")
        .groupBy("text_hash")
        .agg(count("*").alias("n_private"))
    )
    with_counts = lookup(
        sketches.drop("shown"), materialize(unshared_counts), ["text_hash"]
    )
    is_isolated = expr(
        "n_shingles = 0 OR coalesce(n_private, 0) > max_private AS isolated"
    )
    return materialize(
        with_counts.select("doc_id", "digest", "text_hash", "n_shingles", is_isolated)
    )


def _build_shingle_sets(
    docs: DataFrame, screened: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `set_id`, `digest`, `n_shingles` and serialized `shingles` for each distinct non-isolated text."""

    def serialize_shingles(texts: Iterable[bytes]) -> Iterator[bytes]:
        return (similarity.shingles(text).tobytes() for text in texts)

    candidates = screened.filter("NOT isolated")
    texts = filter_possible_matches(
        docs.select("text").withColumns(_text_keys()), candidates, "text_hash"
    )
    distinct_texts = texts.groupBy("digest").agg(any_value("text").alias("text"))
    sets = distinct_texts.join(
        candidates.select("digest", "n_shingles").distinct(), "digest"
    )
    with_ids = sets.withColumn("set_id", monotonically_increasing_id())
    return materialize(
        with_ids.withColumn(
            "shingles", map_bytes(serialize_shingles, "text", "binary")
        ).drop("text")
    )


def _build_probe_signatures(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the signatures needed to find each set's matches, and its `typical` score for anchor selection.

    A matching pair's rarest shared signature is followed by `n_shared` - 1 more frequent ones in both
    sets, so each set can drop that many of its most frequent signatures.
    """

    def compute_signatures(packed_sets: Iterable[bytes]) -> Iterator[list[tuple]]:
        return (
            list(generate_signatures(np.frombuffer(packed, np.uint64), similarity))
            for packed in packed_sets
        )

    bands = map_bytes(
        compute_signatures,
        "shingles",
        "array<struct<band:int,n_shared:int,signatures:array<long>>>",
    )
    exploded = (
        sets.select("set_id", inline(bands))
        .withColumn("signature", explode("signatures"))
        .drop("signatures")
    )
    shared_signatures = (
        exploded.groupBy("signature")
        .agg(count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        desc("n_sets"), "signature"
    )
    return (
        exploded.join(materialize(shared_signatures), "signature")
        .withColumn(
            "typical",
            F.sum(ceil(8 * log2("n_sets"))).over(Window.partitionBy("set_id")),
        )
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= n_shared")
        .select("signature", "set_id", "typical")
    )


def _split_into_blocks(
    members: DataFrame, key: str, tile_sets: int, output_col: str
) -> DataFrame:
    """Split the sets of each `key` into blocks that fit one side of a tile, and add the block id as `output_col`."""
    members = materialize(members)
    load = F.sum(greatest("n_shingles", lit(_TILE_SET_SIZE))) / (
        tile_sets * _TILE_SET_SIZE
    )
    oversized_keys = (
        members.groupBy(key).agg(ceil(load).alias("n_blocks")).filter("n_blocks > 1")
    )
    block_id = xxhash64(key, pmod(xxhash64("set_id"), "n_blocks"))
    return lookup(members, materialize(oversized_keys), [key]).select(
        *members.columns, block_id.alias(output_col)
    )


def _assign_anchor_blocks(
    probes: DataFrame, sets: DataFrame, tile_sets: int
) -> DataFrame:
    """Assign each candidate an `anchor` and a block id (`home`) among that anchor's sets."""
    top_sets = materialize(
        probes.groupBy("signature").agg(
            F.max(struct("typical", "set_id")).alias("leader")
        )
    )
    anchored = (
        probes.join(top_sets, "signature")
        .groupBy("set_id")
        .agg(F.max("leader").set_id.alias("anchor"))
    )
    return _split_into_blocks(
        anchored.join(sets.select("set_id", "n_shingles"), "set_id"),
        "anchor",
        tile_sets,
        "home",
    )


def _count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the left-by-right matrix of intersection sizes by multiplying incidence matrices."""
    common = np.intersect1d(
        *(sorted_distinct(np.concatenate(side)) for side in (left, right)),
        assume_unique=True,
    )

    def build_incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        return np.array(
            [s.take(np.searchsorted(s, columns), mode="clip") == columns for s in sets],
            np.float32,
        )

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        columns = common[start : start + _COLUMNS_PER_PRODUCT]
        counts += (
            build_incidence(left, columns) @ build_incidence(right, columns).T
        ).astype(np.int64)
    return counts


def _find_spanning_edges(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return at most one edge per set, preserving the connectivity of the matches between the tile's two sides."""
    ids = tile["set_id"].to_numpy()
    is_left = tile["is_host"].to_numpy()
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in sets])
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    overlaps = _count_intersections([sets[i] for i in left], [sets[i] for i in right])
    matched_left, matched_right = np.nonzero(
        similarity.links(overlaps, sizes[left, None], sizes[right])
    )
    endpoints = left[matched_left], right[matched_right]
    roots = ids.copy()
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, endpoints[0], roots[endpoints[1]])
        np.minimum.at(roots, endpoints[1], roots[endpoints[0]])
    return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})


def _verify_candidates(
    left: DataFrame, right: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the two sides of each `tile` exactly and return edges (`a`, `b`) to each group's smallest set id."""
    members = left.selectExpr("tile", "set_id", "true AS is_host").union(
        right.selectExpr("tile", "set_id", "false")
    )
    tile_rows = members.join(sets.select("set_id", "shingles"), "set_id")
    return tile_rows.groupBy("tile").applyInArrow(
        lambda tile: _find_spanning_edges(similarity, tile), "a long, b long"
    )


def _label_by_anchor(
    anchor_blocks: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each set a `label`: its anchor's id if the two match, otherwise its own id."""

    def matches_anchor(candidate_sets: pa.Array, anchor_sets: pa.Array) -> pa.Array:
        def is_match(candidate: pa.Scalar, anchor: pa.Scalar) -> bool:
            candidate, anchor = (
                np.frombuffer(packed.as_py(), np.uint64)
                for packed in (candidate, anchor)
            )
            return similarity.links(
                len(np.intersect1d(candidate, anchor, assume_unique=True)),
                len(candidate),
                len(anchor),
            )

        return pa.array(map(is_match, candidate_sets, anchor_sets), pa.bool_())

    anchors = sets.selectExpr("set_id AS anchor", "shingles AS anchor_shingles")
    pairs = lookup(anchor_blocks, anchors, ["anchor"]).join(
        sets.select("set_id", "shingles"), "set_id"
    )
    is_similar = arrow_udf(matches_anchor, "boolean")("shingles", "anchor_shingles")
    label = when(is_similar, col("anchor")).otherwise(col("set_id"))
    return pairs.select("set_id", "n_shingles", "home", label.alias("label"))


def _plan_block_comparisons(labelled: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the (set, `home` block) comparisons needed to find matches not already implied by the labels.

    If two sets share a signature but have different labels, at least one differs from the label of that
    signature's most typical set. Each such set is compared with every block that contains the signature.
    """
    labelled_probes = probes.join(labelled, "set_id")
    mixed_signatures = (
        labelled_probes.groupBy("signature")
        .agg(
            F.max(struct("typical", "label")).label.alias("main"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    unresolved = materialize(
        labelled_probes.drop("typical").join(materialize(mixed_signatures), "signature")
    )
    mismatched = unresolved.filter("label <> main").select(
        "signature", "set_id", "n_shingles"
    )
    return (
        mismatched.join(unresolved.select("signature", "home").distinct(), "signature")
        .drop("signature")
        .distinct()
    )


@frees_scratch
def _cluster_similar_texts(
    docs: DataFrame, screened: DataFrame, similarity: Similarity, tile_sets: int
) -> DataFrame:
    """Return the `digest` and `group` id of each text that matches another text."""
    sets = _build_shingle_sets(docs, screened, similarity)
    probes = materialize(_build_probe_signatures(sets, similarity))
    labelled = materialize(
        _label_by_anchor(
            _assign_anchor_blocks(probes, sets, tile_sets), sets, similarity
        )
    )
    right = _split_into_blocks(
        _plan_block_comparisons(labelled, probes), "home", tile_sets, "tile"
    )
    left = right.select("tile", "home").distinct().join(labelled, "home")
    edges = labelled.selectExpr("set_id AS a", "label AS b").union(
        _verify_candidates(left, right, sets, similarity)
    )
    members = connected_components(edges).join(
        sets.selectExpr("set_id AS node", "digest"), "node"
    )
    return materialize(
        members.select(
            "digest", col("component").cast("string").cast("binary").alias("group")
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, tile_sets: int
) -> DataFrame:
    """Return each row's keys and shingle count, plus its group's `first` row and `group_size` if it has duplicates."""
    screened = _prefilter_documents(docs, similarity)
    clusters = _cluster_similar_texts(docs, screened, similarity, tile_sets)
    group_id = when(col("n_shingles") > 0, coalesce("group", "digest"))
    rows = materialize(
        lookup(screened.drop("isolated"), clusters, ["digest"]).withColumn(
            "group", group_id
        )
    )
    groups = rows.groupBy("group").agg(
        F.min(doc_id_sort_key("digest")).alias("first"), count("*").alias("group_size")
    )
    return lookup(rows, materialize(groups.filter("group_size > 1")), ["group"])


@frees_scratch
def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component, with null ids sorted last.
    Texts are never truncated, and the similarity threshold is inclusive. A text that is null or has no
    words has no shingles and matches nothing. Duplicate rows are each counted and returned. Other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, similarity, tile_sets).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `find_near_duplicates`.

    Ties on id are broken by row content, and identical rows are deduplicated. Texts with no words belong
    to no group and are all kept. Most rows without duplicates avoid a shuffle.
    """
    duplicates = _assign_duplicate_groups(docs, similarity, tile_sets).filter(
        "group_size > 1"
    )
    duplicate_keys = materialize(
        duplicates.selectExpr(
            "digest", "text_hash", "digest = first.digest AS stays"
        ).distinct()
    )
    packed = pack_rows(docs, doc_id=col("doc_id"), **_text_keys())
    candidates = (
        filter_possible_matches(packed, duplicate_keys, "text_hash")
        .withColumn("content", packed_row_hash())
        .transform(
            lookup, duplicate_keys.drop("text_hash"), ["digest"], salt_by=["content"]
        )
    )
    candidates = materialize(candidates.filter("stays IS NOT FALSE"))
    canonical = (
        candidates.filter("stays")
        .groupBy("digest")
        .agg(min_by("row", doc_id_sort_key("content")).alias("row"))
    )
    outputs = (
        filter_definite_non_matches(packed, duplicate_keys, "text_hash"),
        candidates.filter("stays IS NULL"),
        canonical,
    )
    return reduce(DataFrame.union, map(unpack, outputs))
