"""Detect benchmark contamination in documents using only DataFrame functions.

Item-sized windows slide over each document's shingles. Each window's SimHash is looked up in a
Hamming index of the items, and every candidate is verified by exact weighted Jaccard similarity.
Shingles that occur in no item are excluded from fingerprints but still lower the similarity. A
window made up mostly of such shingles cannot match and is never fingerprinted, so the texts are
scanned once and never shuffled. Window aggregates use running sums, so items may be of any length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    log1p,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.columns import bind_once, document_key
from newsloom.llm.item_windows import (
    shingle_occurrence_hash,
    get_nearby_shingles,
    find_candidate_windows,
    add_fingerprints,
    add_overlaps,
)
from newsloom.llm.lookup import LookupTable
from newsloom.llm.simhash import HammingIndex, hamming_distance, simhash
from newsloom.session import materialize

# Weights are fixed-point integers with this many units per nat, so that sums and ties are exact.
WEIGHT_SCALE = 1000
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Lookup tables for a benchmark: shingle weights, fingerprint blocks, items and per-item shingles."""

    vocabulary: LookupTable
    blocks: LookupTable
    items: LookupTable
    item_shingles: LookupTable
    hamming: HammingIndex
    widths: tuple[int, ...]
    unknown_weight: int

    def matches(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the best-matching window for each document and each item found in it.

        Columns: ``doc`` (see ``document_key``), ``item_id``, ``similarity``, the fingerprints' Hamming
        ``distance``, and the window's 0-based ``first_word``. Ties go to the earliest window.
        """
        texts = docs.select(
            document_key(id_column, text_column).alias("doc"),
            _words(text_column).alias("words"),
        )
        by_width = texts.withColumn("width", explode(lit(list(self.widths))))
        known = materialize(
            self.vocabulary.join(
                _explode_shingles(by_width, self.widths), "shingle"
            ).distinct()
        )
        windows = materialize(
            find_candidate_windows(known, threshold, self.unknown_weight)
        )
        candidates = self._candidates(materialize(add_fingerprints(windows, known)))
        shared_shingles = self.item_shingles.join(
            get_nearby_shingles(candidates, known, "item"), "item", "shingle"
        )

        neg_similarity = expr("-overlap / (weight + item_weight - overlap) AS loss")
        best_windows = (
            self.items.join(add_overlaps(candidates, shared_shingles), "item")
            .groupBy("doc", "item")
            .agg(
                first("item_ids").alias("item_ids"),
                F.min(struct(neg_similarity, "position", "distance")).alias("best"),
            )
        )
        return best_windows.filter(-col("best.loss") >= threshold).selectExpr(
            "doc",
            "explode_outer(item_ids) AS item_id",
            "-best.loss AS similarity",
            "best.distance",
            "best.position AS first_word",
        )

    def flag(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``contaminated``, the sorted matching ``item_ids``, and the highest ``similarity`` (0 if no match).

        Null and empty texts are never flagged. The result depends only on the text, so ids may be null.
        """
        matched = self.matches(docs, threshold, id_column, text_column).groupBy("doc")
        matched = matched.agg(
            sort_array(collect_set("item_id")).alias("ids"),
            F.max("similarity").alias("best"),
        )

        def flag_columns(match: Column) -> dict[str, Column]:
            return {
                "contaminated": match.isNotNull(),
                "item_ids": coalesce(match["ids"], array()),
                "similarity": coalesce(match["best"], lit(0.0)),
            }

        return LookupTable.of(matched, 8 * size("ids")).attach(
            docs, document_key(id_column, text_column), flag_columns
        )

    def _candidates(self, windows: DataFrame) -> DataFrame:
        """Pair each window with every ``item`` of the same size whose fingerprint is within the Hamming radius."""
        window_fp = col("fingerprint")
        item_fp = col("item_fingerprint")
        pairs = self.blocks.join(
            windows.select("*", inline(self.hamming.probes(window_fp))),
            "size",
            "block",
            "value",
        )
        within_radius = pairs.filter(
            self.hamming.accepts(window_fp, item_fp, col("block"))
        )
        distance = hamming_distance(window_fp, item_fp).alias("distance")
        return materialize(
            within_radius.select(
                "doc", "width", "position", "size", "weight", "item", distance
            )
        )


def index_benchmark(
    benchmark: DataFrame,
    shingle_words: int = 5,
    hamming: HammingIndex = HammingIndex(),
    id_column: str = "item_id",
    text_column: str = "text",
) -> BenchmarkIndex:
    """Index all benchmark items. Words are lowercased runs of letters and digits, so formatting is ignored.

    Shingles get the IDF weight ln(1 + items / items containing the shingle), which down-weights
    templates shared by many items; every occurrence counts. An item with fewer than ``shingle_words``
    words is a single shingle and must occur in full. Items without words match nothing, items with
    identical words are deduplicated, and an item without an id is reported with a null id.
    """
    texts = benchmark.select(
        col(id_column).alias("id"), _words(text_column).alias("words")
    )
    items = materialize(
        texts.filter("size(words) > 0")
        .groupBy("words")
        .agg(collect_set("id").alias("item_ids"))
        .withColumns(
            {
                "item": xxhash64("words"),
                "width": least(size("words"), lit(shingle_words)),
            }
        )
    )
    n_items, widths = items.selectExpr("count(*)", "collect_set(width)").first()
    widths = tuple(sorted(widths)) or (shingle_words,)

    shingles = _explode_shingles(items.drop("item_ids"), widths).groupBy(
        "item", "n_shingles", "shingle"
    )
    shingles = LookupTable.of(shingles.agg(count("*").alias("repeats")))
    weight = floor(log1p(n_items / count("*")) * WEIGHT_SCALE)
    by_shingle = shingles.rows.groupBy("shingle")
    vocabulary = by_shingle.agg(
        weight.alias("weight"), sort_array(collect_set("n_shingles")).alias("sizes")
    )
    vocabulary = LookupTable.of(vocabulary, 4 * size("sizes"))

    weighted = vocabulary.join(shingles.rows, "shingle").selectExpr(
        "*", "explode(sequence(1, repeats)) AS occurrence"
    )
    item_stats = (
        weighted.withColumn("feature", shingle_occurrence_hash())
        .groupBy("item", "n_shingles")
        .agg(
            F.sum("weight").alias("item_weight"),
            simhash("feature", col("weight")).alias("item_fingerprint"),
        )
    )
    item_stats = LookupTable.of(
        item_stats.join(items.select("item", "item_ids"), "item"), 8 * size("item_ids")
    )
    entries = inline(hamming.entries(col("item_fingerprint")))
    blocks = item_stats.rows.select(
        "item", col("n_shingles").alias("size"), "item_fingerprint", entries
    )
    unknown_weight = math.floor(math.log1p(n_items) * WEIGHT_SCALE)
    return BenchmarkIndex(
        vocabulary,
        LookupTable.of(blocks),
        item_stats,
        shingles,
        hamming,
        widths,
        unknown_weight,
    )


def add_item_fragments(
    benchmark: DataFrame, min_words: int = 8, text_column: str = "text"
) -> DataFrame:
    """Add a row under the item's id for each of its lines, and one for its first and last lines joined.

    Fragments with fewer than ``min_words`` words are dropped. Line deduplication removes the inner
    lines of a leaked item; these rows match what remains.
    """

    def build_fragments(lines: Column) -> Column:
        outer_lines = when(
            size(lines) > 2, concat_ws("\n", get(lines, 0), get(lines, size(lines) - 1))
        )
        return F.filter(
            array_append(lines, outer_lines),
            lambda fragment: size(_words(fragment)) >= min_words,
        )

    texts = array_union(
        array(text_column), bind_once(split(text_column, "\n"), build_fragments)
    )
    return benchmark.withColumn(text_column, explode_outer(texts))


def _words(text: Column | str) -> Column:
    return array_remove(split(lower(coalesce(text, lit(""))), _SEPARATORS), "")


def _explode_shingles(df: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """Explode ``words`` into one row per ``position``, with the hash of the ``width`` words starting there."""
    counted = df.withColumn("n_shingles", size("words") - col("width") + 1)
    positions = when(col("n_shingles") > 0, sequence(lit(0), col("n_shingles") - 1))
    words = (
        when(i < col("width"), col("words")[col("position") + i])
        for i in range(max(widths))
    )
    return (
        counted.withColumn("position", explode(positions))
        .withColumn("shingle", xxhash64(*words))
        .drop("words")
    )
