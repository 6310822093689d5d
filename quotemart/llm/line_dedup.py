"""Near-duplicate line removal using only built-in DataFrame functions.

This is an exact set-similarity join (PPJoin: Xiao, Wang, Lin and Yu, WWW 2008). Each line's tokens are
sorted by ascending frequency, so two similar lines must share a prefix token. Candidate pairs are
pruned by length, positional and bitmap filters, and the remaining pairs are verified against the
lines' actual words.

Identical lines are deduplicated before the join, and one earlier match is enough to remove a line.
Lines with a hot token (a prefix token shared by many lines of similar size) are first compared with a
few neighbours, then with progressively larger samples of the lines sharing that token, stopping at the
first match. Lines with more matches stop sooner, which avoids enumerating all matching pairs for a hot
token. Lines that remain unmatched are joined against all earlier lines, which keeps the result exact.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import count, pairwise, takewhile
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    isnull,
    lag,
    lit,
    lower,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemart.llm.columns import WORD_PATTERN, null_to_empty, pack_rows, unpack
from quotemart.operators.sieve import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from quotemart.scratch import frees_scratch, materialize

# Sort key for a line's position in the corpus: document id (nulls last), text hash, then line number.
_POSITION_COLUMNS = ["no_id", "doc_id", "text_hash", "line_no"]
# 128-bit key that identifies a line's text.
_LINE_KEY = ["line_id", "line_check"]

# Hash columns have high cardinality, so attempting dictionary encoding only adds overhead.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_UNCOMPRESSED_OPTIONS = _NO_DICTIONARY_OPTIONS | {"compression": "none"}

# A token packs 31 bits of the word's hash with the word's log frequency, which starts at bit 32.
_FREQUENCY_LEVEL_SQL = "shiftright(token, 32)"
# Words that occur at least 2**7 times are potential hot tokens.
_IS_FREQUENT_TOKEN_SQL = f"{_FREQUENCY_LEVEL_SQL} >= 7"
# Similar lines mostly fall into two size classes (each 1/3 wide in log2), so one has at least this many lines.
_HOT_TOKEN_MIN_LINES = 64
# A hot token's lines are hashed into buckets of about 32 lines, capped at 4,096 buckets.
_N_NEIGHBOUR_BUCKETS_SQL = f"shiftleft(1L, int(least({_FREQUENCY_LEVEL_SQL} - 5, 12)))"
# Growth factor between successive samples of a hot token's lines, and the minimum expected sample size.
_SAMPLE_GROWTH = 32
_MIN_SAMPLE_SIZE = 4
# A non-decreasing approximation of `place` that is cheaper to shuffle than the full struct.
_APPROX_POSITION_SQL = f"if(place.no_id, {2**63 - 1}L, place.doc_id)"
# Each word flips one bit of the 64-bit `bits` bitmap. That is a weak filter for lines longer than this,
# so they get three more bitmaps, each covering a quarter of the words.
_SHORT_LINE_WORDS = 32
_QUARTER_BITMAP_COLUMNS = ["bits_1", "bits_2", "bits_3"]
_QUARTER_BOUNDARIES = [-(2**30), 0, 2**30]


def _words() -> Column:
    """Tokenize a line into distinct lowercase words.

    Literal replacement is several times faster than a regex, and skipping it when unneeded is faster still.
    """
    line = col("line")
    whitespace = [lit(char) for char in "\t\v\f\r"]
    replaced = reduce(
        lambda text, char: replace(text, char, lit(" ")), whitespace, line
    )
    normalized = when(reduce(or_, map(line.contains, whitespace)), replaced).otherwise(
        line
    )
    return array_except(split(lower(normalized), " "), array(lit("")))


def _document_key() -> dict[str, Column]:
    return {
        "no_id": isnull("doc_id"),
        "doc_id": coalesce("doc_id", lit(0)),
        "text_hash": xxhash64("text"),
    }


def _explode_lines(keyed: DataFrame) -> DataFrame:
    """Explode the keyed documents into one row per line, with its position and line key."""
    lines = keyed.select(
        *_document_key(), posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumns(
        {"line_id": xxhash64("line"), "line_check": xxhash64(lit(1), "line")}
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line's key, earliest position (`place`) and `words`."""
    deduped = lines.groupBy(*_LINE_KEY).agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place"),
        any_value("line").alias("line"),
    )
    return deduped.select(*_LINE_KEY, "place", _words().alias("words"))


def _hash_bucket(word_hash: Column, n_cells: int) -> Column:
    return word_hash.bitwiseAND(n_cells - 1)


def _frequency_levels(hashed: DataFrame, n_cells: int) -> Column:
    """Return an array with one byte per hash bucket: the log frequency of its words across distinct lines.

    The array has bounded size, so every task can sort its tokens without a join. Hash collisions
    overestimate frequencies, which may add candidates, but any consistent order finds every match.
    It is a scalar subquery because a literal would be copied into every query plan string.
    """
    buckets = hashed.selectExpr("explode(hashes) AS hash").select(
        _hash_bucket(col("hash"), n_cells).alias("cell")
    )
    bucket_levels = buckets.groupBy("cell").agg(
        expr("cell * 64L + floor(log2(count(*))) AS entry")
    )
    sorted_levels = bucket_levels.agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    # Backfill empty buckets with the next bucket's level; they are never looked up.
    filled = "array_repeat(tinyint(entry % 64), int(entry div 64 - previous div 64))"
    shifted = "slice(array_prepend(entries, -64L), 1, size(entries))"
    return sorted_levels.selectExpr(
        f"flatten(zip_with(entries, {shifted}, (entry, previous) -> {filled}))"
    ).scalar()


def _add_bitmaps(hashed: DataFrame) -> DataFrame:
    """Add each line's `size` and bitmaps, sorting sentinel values into the hashes to split them into quarters."""
    with_sentinels = sort_array(concat("hashes", array(*map(lit, _QUARTER_BOUNDARIES))))
    splits = {
        f"cut_{i}": array_position("bordered", boundary).cast("int")
        for i, boundary in enumerate(_QUARTER_BOUNDARIES)
    }
    names = ["bits_0", *_QUARTER_BITMAP_COLUMNS]
    bounds = ["0", *splits, "size(bordered) + 1"]
    quarters = (
        expr(f"slice(bordered, {start} + 1, {end} - {start} - 1)")
        for start, end in pairwise(bounds)
    )
    with_splits = hashed.withColumns(
        {"size": size("hashes"), "bordered": with_sentinels}
    ).withColumns(splits)
    # Use a generator so the slices get codegen. Inside `aggregate` they would be interpreted element by element.
    with_quarters = with_splits.select(
        "*", inline(array(struct(*quarters))).alias(*names)
    )
    bitmaps = {
        name: expr(f"aggregate({name}, 0L, (bits, h) -> bits ^ shiftleft(1L, h))")
        for name in names
    }
    with_bitmaps = with_quarters.withColumns(bitmaps)
    long_line_bitmaps = (
        f"if(size > {_SHORT_LINE_WORDS}, {name}, 0L) AS {name}"
        for name in _QUARTER_BITMAP_COLUMNS
    )
    return with_bitmaps.selectExpr(
        *hashed.columns, "size", f"{' ^ '.join(names)} AS bits", *long_line_bitmaps
    )


@frees_scratch
def _build_line_sketches(
    lines: DataFrame, threshold: Fraction, n_cells: int
) -> DataFrame:
    """Return the earliest `place`, `size`, `prefix` of rarest tokens and bitmaps of each distinct non-blank line."""
    hashed = _deduplicate_exact_lines(lines).selectExpr(
        *_LINE_KEY, "place", "transform(words, w -> hash(w)) AS hashes"
    )
    hashed = materialize(_add_bitmaps(hashed), _UNCOMPRESSED_OPTIONS)
    # `levels` is referenced only once, so Spark inlines it into the lambda instead of copying it into each row.
    non_blank = hashed.filter("size > 0").withColumn(
        "levels", _frequency_levels(hashed, n_cells)
    )

    def encode_token(word_hash: Column) -> Column:
        # Lambdas run in interpreted mode, where bitwise operations are much cheaper than checked arithmetic.
        level = get("levels", _hash_bucket(word_hash, n_cells)).cast("long")
        # Spark only avoids boxing when sorting an array if its elements are non-nullable.
        return coalesce(
            shiftleft(level, 32).bitwiseOR(shiftrightunsigned(word_hash, 1)), lit(0)
        )

    min_overlap = f"(size * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix = F.slice(
        sort_array(transform("hashes", encode_token)),
        1,
        expr(f"int(size - {min_overlap} + 1)"),
    )
    return materialize(
        non_blank.withColumn("prefix", prefix).drop("hashes", "levels"),
        _UNCOMPRESSED_OPTIONS,
    )


def _candidate_filter(threshold: Fraction) -> Column:
    """Build the length, positional and bitmap filters for prefix entries `a` and `b` that share a token.

    Each word found in only one line flips one bit, so the Hamming distance between the bitmaps is a
    lower bound on the size of the symmetric difference.
    """
    num = threshold.numerator
    denom = threshold.denominator
    quarters = [f"a.{name} ^ b.{name}" for name in _QUARTER_BITMAP_COLUMNS]
    quarters.append(" ^ ".join(["a.bits ^ b.bits", *quarters]))
    hamming_distance = " + ".join(f"bit_count({quarter})" for quarter in quarters)
    scaled_limit = f"(a.size + b.size) * {denom - num}L"
    return expr(f"""
        bit_count(a.bits ^ b.bits) * {denom + num}L <= {scaled_limit}
        AND least(a.size, b.size) * {denom}L >= greatest(a.size, b.size) * {num}L
        AND least(a.size - a.position, b.size - b.position) * {denom + num}L >= (a.size + b.size) * {num}L
        AND (least(a.size, b.size) <= {_SHORT_LINE_WORDS} OR ({hamming_distance}) * {denom + num}L <= {scaled_limit})
    """)


def _explode_prefixes(sketches: DataFrame, *extra_cols: str) -> DataFrame:
    entry = posexplode("prefix").alias("position", "token")
    return sketches.select(
        "line_id", "size", "bits", *_QUARTER_BITMAP_COLUMNS, *extra_cols, entry
    )


def _find_hot_tokens(sketches: DataFrame) -> DataFrame:
    """Return the prefix tokens shared by many lines of similar size, with the `count` of those lines."""
    binned = sketches.withColumn("size_class", expr("floor(3 * log2(size))"))
    token_counts = (
        _explode_prefixes(binned, "size_class")
        .filter(_IS_FREQUENT_TOKEN_SQL)
        .groupBy("token", "size_class")
        .count()
    )
    return token_counts.filter(col("count") >= _HOT_TOKEN_MIN_LINES)


def _find_neighbour_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of each line and the previous line with the same prefix token and bucket."""
    bucket = expr(f"pmod(xxhash64(line_id, token), {_N_NEIGHBOUR_BUCKETS_SQL})")
    window = Window.partitionBy("token", bucket).orderBy("place")
    entry = struct("line_id", "size", "position", "bits", *_QUARTER_BITMAP_COLUMNS)
    pairs = entries.select(entry.alias("a"), lag(entry).over(window).alias("b"))
    return pairs.filter(_candidate_filter(threshold)).selectExpr(
        "a.line_id AS a", "b.line_id AS b"
    )


def _find_sampled_pairs(
    entries: DataFrame, removed: DataFrame, step: int, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of each unmatched line and a 1-in-`step` sample of earlier lines sharing a token."""
    sample = entries.filter(f"pmod(xxhash64(token, line_id), {step}) = 0")
    join_condition = expr("a.token = b.token AND a.place > b.place")
    pairs = (
        _exclude_removed(entries, removed)
        .alias("a")
        .join(sample.alias("b"), _candidate_filter(threshold) & join_condition)
    )
    return pairs.selectExpr("a.line_id AS a", "b.line_id AS b")


def _exclude_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Anti-join `rows` against the `removed` lines, prefiltering so that most rows avoid a shuffle."""
    false_positives = filter_possible_matches(rows, removed, "line_id").join(
        removed, _LINE_KEY, "left_anti"
    )
    return false_positives.unionByName(
        filter_definite_non_matches(rows, removed, "line_id")
    )


def _flag_removed(sketches: DataFrame, removed: DataFrame) -> DataFrame:
    """Add a `removed` flag to each sketch. Most lines that are not removed avoid a shuffle."""
    flagged = removed.withColumn("removed", lit(True))
    candidates = materialize(
        filter_possible_matches(sketches, removed, "line_id").join(
            flagged, _LINE_KEY, "left"
        )
    )
    non_matches = filter_definite_non_matches(sketches, removed, "line_id")
    return candidates.unionByName(non_matches, allowMissingColumns=True).fillna(
        {"removed": False}
    )


def _find_remaining_pairs(
    flagged: DataFrame, threshold: Fraction, n_slices: int
) -> DataFrame:
    """Return all candidate pairs whose later line is not yet `removed`, possibly with a few extra pairs.

    The longer line probes with its full prefix in its own size band. The shorter line is indexed under
    a shorter prefix, in every band where the length and positional filters allow a match.
    For frequent tokens, removed lines probe a separate index partition (`lane`) of unmatched lines only.
    """
    num = threshold.numerator
    denom = threshold.denominator
    entries = _explode_prefixes(
        flagged.withColumn("band", expr("floor(log2(size))")),
        "removed",
        "band",
        "place",
    )
    entries = entries.withColumn(
        "place", expr(f"if({_IS_FREQUENT_TOKEN_SQL}, {_APPROX_POSITION_SQL}, 0L)")
    )
    probes = entries.withColumn(
        "lane", expr(f"int(removed AND {_IS_FREQUENT_TOKEN_SQL})")
    )
    max_match_size = f"(size - position) * {denom + num}L div {num} - size"
    index = (
        entries.filter(f"{max_match_size} >= size")
        .withColumn(
            "band", expr(f"explode(sequence(band, floor(log2({max_match_size}))))")
        )
        .withColumn(
            "lane",
            expr(
                f"explode(if(NOT removed AND {_IS_FREQUENT_TOKEN_SQL}, array(0, 1), array(0)))"
            ),
        )
    )
    join_condition = expr("""
        a.bucket = b.bucket AND (NOT a.removed AND a.place >= b.place OR NOT b.removed AND b.place >= a.place)
        AND (a.size > b.size OR a.size = b.size AND a.line_id > b.line_id)
    """)

    def join_slice(slice_id: int) -> DataFrame:
        # A single numeric join key lets Spark use radix sort.
        join_key = expr("(token * 64 + band) * 2 + lane")
        a, b = (
            side.filter(f"token % {n_slices} = {slice_id}").withColumn(
                "bucket", join_key
            )
            for side in (probes, index)
        )
        pairs = a.alias("a").join(
            b.alias("b"), _candidate_filter(threshold) & join_condition
        )
        return materialize(pairs.selectExpr("a.line_id AS a", "b.line_id AS b"))

    return reduce(DataFrame.union, map(join_slice, range(n_slices)))


@frees_scratch
def _later_matches(
    pairs: DataFrame, keyed: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs of line ids (`a`, `b`) against the threshold and return each match's later line key.

    Only documents containing the first occurrence of a candidate line are split again.
    """
    pairs = materialize(pairs.distinct())
    candidate_ids = pairs.selectExpr("explode(array(a, b)) AS line_id")
    doc_hashes = filter_possible_matches(sketches, candidate_ids, "line_id").select(
        "place.text_hash"
    )
    lines = _explode_lines(filter_possible_matches(keyed, doc_hashes, "text_hash"))
    tokenized = materialize(
        _deduplicate_exact_lines(
            filter_possible_matches(lines, candidate_ids, "line_id")
        ),
        _NO_DICTIONARY_OPTIONS,
    )
    num = threshold.numerator
    denom = threshold.denominator
    is_similar = f"size(array_intersect(x.words, y.words)) * {denom + num}L >= (size(x.words) + size(y.words)) * {num}L"
    later_key = (
        f"if(x.place > y.place, x.{name}, y.{name}) AS {name}" for name in _LINE_KEY
    )
    joined = pairs.join(tokenized.alias("x"), expr("a = x.line_id")).join(
        tokenized.alias("y"), expr("b = y.line_id")
    )
    return materialize(joined.filter(is_similar).selectExpr(*later_key).distinct())


@frees_scratch
def _find_hot_token_matches(
    keyed: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines that match an earlier neighbouring or sampled line with the same hot token."""
    hot_tokens = materialize(_find_hot_tokens(sketches))
    entries = filter_possible_matches(
        _explode_prefixes(sketches, "line_check", "place").filter(
            _IS_FREQUENT_TOKEN_SQL
        ),
        hot_tokens,
        "token",
    )
    entries = materialize(entries)
    removed = _later_matches(
        _find_neighbour_pairs(entries, threshold), keyed, sketches, threshold
    )

    def get_eligible_tokens(step: int) -> DataFrame:
        return hot_tokens.filter(col("count") >= step * _MIN_SAMPLE_SIZE)

    steps = takewhile(
        lambda step: not get_eligible_tokens(step).isEmpty(),
        (_SAMPLE_GROWTH**n for n in count(1)),
    )
    for step in sorted(steps, reverse=True):
        pairs = _find_sampled_pairs(
            filter_possible_matches(entries, get_eligible_tokens(step), "token"),
            removed,
            step,
            threshold,
        )
        removed = removed.union(_later_matches(pairs, keyed, sketches, threshold))
    return removed


def _rebuild_documents(docs: DataFrame, retained_positions: DataFrame) -> DataFrame:
    doc_key = _document_key()
    retained_by_doc = materialize(
        retained_positions.groupBy(*doc_key).agg(collect_list("line_no").alias("kept"))
    )
    line_numbers = sequence(lit(0), size("lines") - 1)
    removal_candidates = array_except(line_numbers, coalesce("kept", array()))
    retained_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda i: col("lines")[i]
    )
    rebuilt = (
        pack_rows(docs, **doc_key)
        .join(retained_by_doc, list(doc_key), "left")
        .withColumn("lines", split(null_to_empty("row.text"), "\n"))
        .withColumn(
            "removed_lines",
            F.filter(removal_candidates, lambda i: col("lines")[i].rlike(WORD_PATTERN)),
        )
        .withColumn(
            "text", when(size("removed_lines") > 0, array_join(retained_lines, "\n"))
        )
        .withColumn("text", coalesce("text", "row.text"))
    )
    return unpack(rebuilt, "text", "removed_lines")


@frees_scratch
def remove_similar_lines(
    docs: DataFrame,
    threshold: Fraction = Fraction(80, 100),
    n_cells: int = 2**20,
    n_slices: int = 2,
) -> DataFrame:
    """Remove lines from `text` that match an earlier line in the corpus, and list their numbers in `removed_lines`.

    Lines are split on line feeds and numbered from 0. Two lines match if the Jaccard similarity of their
    lowercase word sets is at least `threshold`, even if the earlier line is itself removed. Documents
    are ordered by `doc_id` (nulls last), then by text hash. Word frequencies are counted over all
    distinct lines in `n_cells` hash buckets, ideally a power of two. The join processes tokens in
    `n_slices` passes, so only one slice's shuffle data is on disk at a time.

    Blank lines are always kept, null and empty texts are unchanged, and long texts are not truncated.
    Rows with the same id and text are treated as one document and get the same result. Output columns
    overwrite existing columns of the same name; others pass through. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    keyed = docs.select("doc_id", "text").withColumns(_document_key())
    sketches = _build_line_sketches(_explode_lines(keyed), threshold, n_cells)
    removed = _find_hot_token_matches(keyed, sketches, threshold)
    remaining_pairs = _find_remaining_pairs(
        _flag_removed(sketches, removed), threshold, n_slices
    )
    removed = removed.union(_later_matches(remaining_pairs, keyed, sketches, threshold))
    return _rebuild_documents(
        docs, _exclude_removed(sketches, removed).select("place.*")
    )
