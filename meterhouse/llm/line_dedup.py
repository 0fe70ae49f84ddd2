"""Exact and near-duplicate line removal across a corpus, using only native Spark expressions.

Each line gets a MinHash signature over its character shingles, and lines that share an LSH band become
candidate pairs. Candidates are linked if their exact Jaccard similarity meets the threshold, and only the
first line of each connected component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm import components
from meterhouse.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    let,
    pack_rows,
    store,
    stored_step,
    sanitize_text,
    unpack_rows,
)
from meterhouse.operators.joins import broadcast_if_small

_WHITE_SPACE = " \t\r\x0b\x0c"
# Shingles are sliced from UTF-32, whose fixed width gives a character's offset without scanning the line.
_BYTES_PER_CHAR = 4
# With this many hashes per signature slot, fewer than 2% of the slots stay empty.
_HASHES_PER_SLOT = 4
_ROUNDING_TOLERANCE = 1e-6
# The aggregation does one group lookup per shingle, and Spark's fast hash map holds only 65,536 groups by default.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"
}


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold and MinHash LSH parameters for near-duplicate line detection."""

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    hashes_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.hashes_per_band) < 1
        ):
            raise ConfigurationError(
                "the threshold must be in (0, 1], and all sizes positive"
            )

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two lines of this similarity share a band (by default > 0.99 at 0.8 and up)."""
        return 1 - (1 - similarity**self.hashes_per_band) ** self.bands


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one line per near-duplicate cluster, and add ``n_lines`` and ``n_removed`` to each document.

    Text is split on line feeds, and whole lines are compared ignoring case and surrounding whitespace. The
    first occurrence in the document with the smallest id is kept; null ids sort last, and ties on id are
    broken by a hash of the text. Lines and shingles are identified by 64-bit hashes.

    Blank lines are neither counted nor removed. A line shorter than a shingle only matches its duplicates.
    Null and empty texts are unchanged. Rows with the same id and text are deduplicated into one document.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    lines = (
        # Compute the key first: in the same select as the split, the whole text would be rehashed for every line.
        docs.select(
            column(id_col).alias("doc_id"),
            *document_key(id_col, text_col),
            sanitize_text(text_col).alias("text"),
        )
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(~_is_blank(F.col("line")))
        .withColumn("line", _trim_line(F.col("line")))
        .withColumn("line_id", F.xxhash64("line"))
    )
    return _rebuild_documents(
        docs, _select_first_occurrences(lines, similarity), id_col, text_col
    )


@stored_step
def _select_first_occurrences(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Select the first line of each connected component, and collect the line numbers per document as ``kept``."""
    pairs = _pair_with_pivots(lines, similarity)
    lines = _nullify_unpaired_texts(lines, pairs)
    forest = _build_components(
        _compare_with_pivots(pairs, lines, similarity), similarity.threshold
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *DOCUMENT_KEY, "number"
    )
    return (
        components.find_roots(lines.drop("line"), "line_id", forest, "root")
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("kept"))
    )


def _band_hashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one (``line_id``, ``bucket``) row per distinct line and band of its MinHash signature.

    Uses fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each shingle hash maps to one
    signature slot and contributes only to that slot's minimum. Short lines have few shingles, so they are
    hashed in multiple passes, with later passes filling only the slots that are still empty.

    Lines are deduplicated first, so each text is hashed once and aggregating its minima needs no extra shuffle.
    """
    chars = F.col("chars")
    shingle_hash = F.col("hash")
    band_size = similarity.hashes_per_band
    slots = range(similarity.bands * band_size)
    starts = _shingle_starts(chars, similarity.shingle_chars)
    num_passes = F.ceil(_HASHES_PER_SLOT * len(slots) / F.size(starts))
    band = F.shiftright(shingle_hash, 28).bitwiseAND((1 << 20) - 1) % similarity.bands
    entry = F.shiftleft("pass", 28).bitwiseOR(shingle_hash.bitwiseAND((1 << 28) - 1))
    minima = [F.expr(f"min(entry) FILTER (WHERE slot = {slot})") for slot in slots]
    signatures = (
        lines.select("line_id", "line")
        .dropDuplicates(["line_id"])
        .select("line_id", F.encode(F.lower("line"), "UTF-32").alias("chars"))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), num_passes)))
        .withColumn("start", F.explode(starts))
        .withColumn(
            "hash",
            F.xxhash64(
                F.substring(chars, "start", similarity.shingle_chars * _BYTES_PER_CHAR),
                "pass",
            ),
        )
        .withColumns(
            {
                "slot": band * band_size
                + F.shiftrightunsigned(shingle_hash, 48) % band_size,
                "entry": entry,
            }
        )
        .groupBy("line_id")
        .agg(
            F.array(
                *(F.array(*minima[i : i + band_size]) for i in slots[::band_size])
            ).alias("signature")
        )
    )

    def densify_slot(slot_index: int) -> Column:
        """Return the slot's minimum or, if empty, that of another slot in its band, tagged with the source slot."""
        fallbacks = sorted((slot_index ^ source, source) for source in range(band_size))
        return F.coalesce(
            *(F.col("minima")[source].bitwiseOR(tag << 48) for tag, source in fallbacks)
        )

    return (
        signatures.select("line_id", F.posexplode("signature").alias("band", "minima"))
        .filter(densify_slot(0).isNotNull())
        .select(
            "line_id",
            F.xxhash64(
                F.col("band").cast("long"), *map(densify_slot, range(band_size))
            ).alias("bucket"),
        )
    )


@stored_step
def _find_shared_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``line_id`` and ``bucket`` for buckets with multiple lines; ``others`` counts the other members."""
    bucket_members = store(_band_hashes(lines, similarity), _HIGH_CARDINALITY_AGG_CONF)
    bucket_sizes = store(
        bucket_members.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    return bucket_members.join(_hint_hash_join(bucket_sizes), "bucket")


@stored_step
def _pair_with_pivots(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Pair each ``line_id`` with the ``pivot`` of each of its buckets, and return the distinct pairs.

    This avoids an all-pairs comparison within a bucket. The pivot is the line with the most bucket collisions,
    which in a near-duplicate cluster is one of the least modified variants.
    """
    shared_buckets = _find_shared_buckets(lines, similarity)
    pivots = (
        shared_buckets.join(
            shared_buckets.groupBy("line_id").agg(F.sum("others").alias("company")),
            "line_id",
        )
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "line_id"))["line_id"].alias("pivot"))
    )
    pairs = shared_buckets.join(pivots, "bucket").filter(
        F.col("line_id") != F.col("pivot")
    )
    return pairs.select("line_id", "pivot").distinct()


@stored_step
def _nullify_unpaired_texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialise all lines, setting ``line`` to null for those that are not in any candidate pair."""
    paired_ids = store(
        pairs.select(F.explode(F.array("line_id", "pivot")).alias("paired")).distinct()
    )
    joined = lines.join(
        _hint_hash_join(paired_ids), F.col("line_id") == F.col("paired"), "left"
    )
    return joined.withColumn("line", F.when(F.isnotnull("paired"), F.col("line"))).drop(
        "paired"
    )


@stored_step
def _compare_with_pivots(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Add ``pivot_size`` (distinct shingle count) and the shingles ``added`` and ``dropped`` relative to the pivot."""
    texts = store(
        lines.filter(F.isnotnull("line")).select("line_id", "line").distinct()
    )
    return (
        pairs.join(texts.toDF("pivot", "pivot_line"), "pivot")
        .join(texts, "line_id")
        .withColumns(
            {
                "own": _shingle_hashes("line", similarity),
                "theirs": _shingle_hashes("pivot_line", similarity),
            }
        )
        .select(
            "line_id",
            "pivot",
            F.size(F.array_distinct("theirs")).alias("pivot_size"),
            F.array_except("own", "theirs").alias("added"),
            F.array_except("theirs", "own").alias("dropped"),
        )
    )


@stored_step
def _build_components(compared: DataFrame, threshold: float) -> DataFrame:
    """Build a union-find forest over ``line_id`` that connects any two similar lines that share a band.

    Line-to-pivot edges resolve most clusters in linear time. Line-to-line edges are searched for only
    when a pivot's lines still span multiple components.
    """
    jaccard = (F.col("pivot_size") - F.size("dropped")) / (
        F.col("pivot_size") + F.size("added")
    )
    forest = components.union(
        compared.filter(jaccard >= threshold).select("line_id", "pivot").toDF("a", "b")
    )

    with_roots = components.find_roots(compared, "line_id", forest, "root")
    unresolved_pivots = store(
        with_roots.groupBy("pivot")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    unresolved = store(
        with_roots.join(_hint_hash_join(unresolved_pivots), "pivot", "left_semi")
    )
    return components.union(
        _filter_by_jaccard(
            _find_cross_component_pairs(unresolved, threshold), unresolved, threshold
        ),
        forest,
    )


def _find_cross_component_pairs(compared: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) with the same ``pivot`` but different roots, with no false negatives.

    Two lines are similar if and only if their shared differences from the pivot number at least the sum of
    their ``need`` values, which is positive unless both are similar to the pivot. This applies prefix filtering
    to those differences: ordered rarest first, the first shared one must leave enough ``remaining`` in both lines.
    Lines that only share a template fail this filter and are never paired.
    """
    weighted_diff = F.size("dropped") + threshold * F.size("added")
    required_overlap = (weighted_diff - (1 - threshold) * F.col("pivot_size") / 2) / (
        1 + threshold
    ) - _ROUNDING_TOLERANCE
    differences = compared.select(
        "line_id",
        "pivot",
        "root",
        required_overlap.alias("need"),
        F.explode(F.concat("added", "dropped")).alias("shingle"),
    )
    # Shingles from the same edit occur in the same lines, so group them to avoid generating duplicate pairs.
    cross_component_shingles = store(
        differences.groupBy("pivot", "shingle")
        .agg(
            F.bit_xor(F.xxhash64("pivot", "line_id")).alias("edit"),
            F.count("*").alias("frequency"),
            (F.min("root") < F.max("root")).alias("contested"),
        )
        .filter("contested")
    )
    frequency_window = Window.partitionBy("line_id", "pivot").orderBy(
        F.desc("frequency"), "edit"
    )
    edits = store(
        differences.join(
            _hint_hash_join(cross_component_shingles), ["pivot", "shingle"]
        )
        .groupBy("line_id", "pivot", "root", "need", "edit", "frequency")
        .agg(F.sum(F.count("*")).over(frequency_window).alias("remaining"))
        .withColumn(
            "previous", F.coalesce(F.lead("edit").over(frequency_window), "line_id")
        )
    )
    # In a similar pair, the line with the smaller `need` has `remaining >= 2 * need`, and at least one line is
    # outside the edit's largest component. Restrict the probe side of the join accordingly.
    candidate_edits = (
        edits.groupBy("edit", "root")
        .agg(
            F.count("*").alias("lines"),
            F.bool_or(F.col("remaining") >= 2 * F.col("need")).alias("promising"),
        )
        .groupBy("edit")
        .agg(
            F.max(F.struct("lines", "root"))["root"].alias("largest"),
            F.bool_or("promising").alias("promising"),
        )
        .filter("promising")
    )
    probes = store(
        edits.join(candidate_edits, "edit").filter(F.col("root") != F.col("largest"))
    )
    can_reach_overlap = F.least("probe.remaining", "other.remaining") >= F.col(
        "probe.need"
    ) + F.col("other.need")
    # Match two probes in one direction only, and skip pairs that also share the previous edit.
    is_canonical_order = (F.col("other.root") == F.col("largest")) | (
        F.col("probe.root") < F.col("other.root")
    )
    id_cols = "probe.line_id", "other.line_id"
    return (
        probes.alias("probe")
        .join(edits.alias("other"), ["pivot", "edit"])
        .filter(
            is_canonical_order
            & can_reach_overlap
            & (F.col("probe.previous") != F.col("other.previous"))
        )
        .select("pivot", F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b"))
        .distinct()
    )


def _filter_by_jaccard(
    pairs: DataFrame, compared: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity, derived from their differences from the pivot, meets the threshold."""
    for side in "ab":
        differences = F.struct("pivot_size", "added", "dropped").alias(f"of_{side}")
        pairs = pairs.join(
            compared.select("pivot", F.col("line_id").alias(side), differences),
            ["pivot", side],
        )
    a, b = F.col("of_a"), F.col("of_b")
    num_shared_diffs = F.size(F.array_intersect(a.added, b.added)) + F.size(
        F.array_intersect(a.dropped, b.dropped)
    )
    intersection_size = (
        a.pivot_size - F.size(a.dropped) - F.size(b.dropped) + num_shared_diffs
    )
    union_size = a.pivot_size + F.size(a.added) + F.size(b.added) - num_shared_diffs
    return pairs.filter(intersection_size / union_size >= threshold).select("a", "b")


def _rebuild_documents(
    docs: DataFrame, first_occurrences: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Rebuild each document's text from its blank lines and the line numbers in the ``kept`` column."""
    lines = F.col("lines")
    kept_indices = F.coalesce("kept", F.array().cast("array<int>"))
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    output_indices = F.sort_array(F.concat(kept_indices, "blank"))
    rebuilt_text = F.array_join(
        let(
            lines,
            lambda line_array: F.transform(output_indices, lambda i: line_array[i]),
        ),
        "\n",
    )
    num_non_blank = (F.size(lines) - F.size("blank")).cast("long")
    joined = (
        pack_rows(docs, *document_key(id_col, text_col))
        .dropDuplicates(DOCUMENT_KEY)
        .join(first_occurrences, DOCUMENT_KEY, "left")
        .withColumn("text", F.col("row")[text_col])
        .withColumn("lines", F.split(sanitize_text("text"), "\n"))
        .withColumn("blank", blank_indices)
    )
    num_removed = num_non_blank - F.size(kept_indices)
    new_text = F.when(num_removed > 0, rebuilt_text).otherwise(F.col("text"))
    return unpack_rows(
        joined, {text_col: new_text, "n_lines": num_non_blank, "n_removed": num_removed}
    )


def _hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join on a narrow table, to avoid sorting and spilling the wide side."""
    hinted = broadcast_if_small(df)
    return df.hint("shuffle_hash") if hinted is df else hinted


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITE_SPACE)) == ""


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. ``rtrim`` scans the whole line, so it is applied only when needed."""
    has_trailing_space = reduce(or_, map(line.endswith, _WHITE_SPACE))
    return F.ltrim(
        F.when(has_trailing_space, F.rtrim(line, F.lit(_WHITE_SPACE))).otherwise(line),
        F.lit(_WHITE_SPACE),
    )


def _shingle_hashes(line_col: str, similarity: LineSimilarity) -> Column:
    """Return an array with the hash of each shingle in a line."""
    shingle_chars = similarity.shingle_chars

    def hash_shingles(chars: Column) -> Column:
        starts = _shingle_starts(chars, shingle_chars)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                F.substring(chars, start, shingle_chars * _BYTES_PER_CHAR)
            ),
        )

    return let(F.encode(F.lower(line_col), "UTF-32"), hash_shingles)


def _shingle_starts(chars: Column, shingle_chars: int) -> Column:
    """Return the 1-based byte offset of each shingle. A line shorter than a shingle yields a single shingle."""
    return F.sequence(
        F.lit(1),
        F.greatest(F.length(chars) - shingle_chars * _BYTES_PER_CHAR + 1, F.lit(1)),
        F.lit(_BYTES_PER_CHAR),
    )
