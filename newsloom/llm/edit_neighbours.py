"""Edit-distance self-join of lines via deletion neighbourhoods, using only DataFrame functions.

Two lines within k edits share a variant obtained by deleting up to k characters. A long line has
too many variants to emit, so it is first shortened without losing matches: of the k + 1 segments of
the shorter line, at least one is unedited and appears at nearly the same offset in the longer line.
Lines that share such a segment remove it and add its hash to their join key. After a few splits
only a short residual containing the differences remains, and all of its variants are emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    levenshtein,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsloom.llm.columns import bind_once
from newsloom.llm.lookup import LookupTable
from newsloom.session import materialize

MAX_SEGMENT_CHARS = 24
# With one edit a split yields only two halves, so several splits can run before unshared keys are pruned.
_SPLITS_PER_CHECKPOINT = 7
_COMPARE_CHUNK_CHARS = 128


def segment_keys(line: Column, max_edits: int) -> Column:
    """Hash the line's segments into blocking keys. Lines within ``max_edits`` of each other share a key."""
    keys = []
    for length_diff in range(max_edits + 1):
        length = F.length(line) - length_diff
        for index, shift in _segment_alignments(length_diff, max_edits):
            start, width = _segment_bounds(length, lit(index), lit(shift), max_edits)
            keys.append(xxhash64(length, lit(index), substring(line, start, width)))
    return array(*keys)


def find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each distinct ``line`` within ``max_edits`` of a line with a lower ``place``.

    Lines that produce a variant through the same splits and deletions are equidistant from any other
    line that produces it. Only the earliest of them needs to be a candidate, which bounds the number
    of candidates per variant regardless of how many lines share it.
    """
    texts = LookupTable.of(lines.select("place", "line"), octet_length("line"))
    variants = _generate_deletion_variants(
        _reduce_to_residuals(texts.rows, max_edits), max_edits
    )
    by_shape = variants.groupBy("variant", "shape").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    variant_index = by_shape.groupBy("variant").agg(
        collect_set("first").alias("firsts"), F.max("n").alias("n")
    )
    variant_index = LookupTable.of(
        variant_index.filter("n > 1 OR size(firsts) > 1"), 64 * size("firsts")
    )
    matches = variant_index.join(variants, "variant").select(
        "place", explode("firsts").alias("earlier")
    )
    candidates = matches.filter("earlier < place").distinct()

    earlier_texts = LookupTable(
        texts.rows.toDF("earlier", "earlier_line"), texts.n_bytes
    )
    pairs = earlier_texts.join(texts.join(candidates, "place"), "earlier")
    return (
        pairs.filter(within_edit_distance("line", "earlier_line", max_edits))
        .select("place")
        .distinct()
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> Column:
    """Check that the Levenshtein distance is at most ``max_edits``.

    The common prefix and suffix are skipped in linear time.
    """

    def trim_prefix_and_reverse(pair: Column) -> Column:
        chunks = (
            regexp_extract_all(pair[side], lit(f"(?s).{{1,{_COMPARE_CHUNK_CHARS}}}"), 0)
            for side in (0, 1)
        )
        first_mismatch = array_position(
            zip_with(*chunks, lambda a, b: a.eqNullSafe(b)), False
        )
        start = (greatest(first_mismatch - 1, lit(0)) * _COMPARE_CHUNK_CHARS + 1).cast(
            "int"
        )
        return bind_once(
            start, lambda pos: transform(pair, lambda line: reverse(substr(line, pos)))
        )

    trimmed = bind_once(
        bind_once(array(left, right), trim_prefix_and_reverse), trim_prefix_and_reverse
    )
    return bind_once(
        trimmed, lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0
    )


def _segment_alignments(length_diff: int, max_edits: int) -> list[tuple[int, int]]:
    """List each ``(index, shift)`` at which a line can contain a segment of a line ``length_diff`` shorter.

    At least one unedited segment has no more edits on either side of it than there are segments on
    that side (Li, Deng, Wang and Feng, 2011).
    """
    return [
        (index, shift)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]


def _segment_bounds(
    length: Column, index: Column, shift: Column, max_edits: int
) -> tuple[Column, Column]:
    """Return the 1-based start and the width of a segment in a line of ``length`` characters."""
    start, end = (
        (length.cast("bigint") * n / (max_edits + 1)).cast("int")
        for n in (index, index + 1)
    )
    return start + shift + 1, end - start


def _reduce_to_residuals(lines: DataFrame, max_edits: int) -> DataFrame:
    """Reduce lines to a short residual, ``rest``. ``key`` hashes the removed segments and ``shape`` their shifts."""
    residuals = lines.select(
        "place",
        col("line").alias("rest"),
        explode(sequence(lit(0), lit(max_edits))).alias("surplus"),
        *(lit(0).cast("bigint").alias(name) for name in ("key", "shape")),
    )
    while not residuals.filter(
        F.length("rest") - col("surplus") > _max_residual_length(max_edits)
    ).isEmpty():
        for _ in range(_SPLITS_PER_CHECKPOINT if max_edits == 1 else 1):
            residuals = _remove_segment(residuals, max_edits)
        shared_keys = LookupTable.of(
            residuals.groupBy("key").count().filter("count > 1").select("key")
        )
        residuals = materialize(shared_keys.join(residuals, "key"))
    return residuals


def _max_residual_length(max_edits: int) -> int:
    return max(MAX_SEGMENT_CHARS, max_edits)


def _remove_segment(residuals: DataFrame, max_edits: int) -> DataFrame:
    alignments = lit(
        [
            [list(pair) for pair in _segment_alignments(diff, max_edits)]
            for diff in range(max_edits + 1)
        ]
    )
    length = F.length("rest") - col("surplus")
    index = col("cut")[0]
    shift = col("cut")[1]
    start, width = _segment_bounds(length, index, shift, max_edits)
    alignment = explode_outer(
        when(length > _max_residual_length(max_edits), alignments[col("surplus")])
    )
    key = xxhash64("key", length, index, substring("rest", start, width))
    return residuals.withColumn("cut", alignment).select(
        "place",
        coalesce(overlay("rest", lit(""), start, width), "rest").alias("rest"),
        "surplus",
        when(col("cut").isNull(), col("key")).otherwise(key).alias("key"),
        xxhash64("shape", shift).alias("shape"),
    )


def _generate_deletion_variants(residuals: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant with up to ``max_edits`` characters deleted. Position 0 means no deletion."""
    variants = residuals.withColumn("at", lit(0))
    for _ in range(max_edits):
        next_pos = explode(
            when(col("at") <= F.length("rest"), sequence("at", F.length("rest")))
        )
        edited = when(col("at") > 0, overlay("rest", lit(""), "at", 1)).otherwise(
            col("rest")
        )
        variants = variants.withColumn("at", next_pos).withColumns(
            {"rest": edited, "shape": xxhash64("shape", "at")}
        )
    return variants.select("place", xxhash64("key", "rest").alias("variant"), "shape")
