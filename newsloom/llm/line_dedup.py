"""Corpus-wide line deduplication, by exact match or small edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from newsloom.llm.columns import bind_once, digest, document_key
from newsloom.llm.edit_neighbours import segment_keys, find_near_duplicate_lines
from newsloom.llm.lookup import LookupTable
from newsloom.session import materialize

_TRIM_CHARS = " \t\r"


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_fuzzy_chars: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. A line is earlier if it is in a document with a lower id or higher up in the same
    document, even if it is itself removed. Ties on id are broken by a text hash, and null ids sort
    last. Lines shorter than ``min_fuzzy_chars`` characters only match exactly, since a single edit
    changes their meaning. Blank lines are preserved.

    Every row is returned, with ``n_removed_lines`` and ``n_near_lines`` (the removed lines that had
    no earlier exact duplicate). A null text stays null, and a text with all its lines removed becomes
    empty. Only built-in DataFrame functions are used. Lines are shuffled as hashes, except those that
    share a whole segment with another line; the cost of comparing these grows steeply with ``max_edits``.
    """
    if max_edits < 0 or min_fuzzy_chars <= 2 * max_edits:
        raise ValueError(
            "max_edits must not be negative, and min_fuzzy_chars must exceed twice that."
        )
    doc_key = document_key(id_column, text_column)
    texts = docs.select(doc_key.alias("doc"), col(text_column).alias("text"))
    segments = when(
        length("line") >= min_fuzzy_chars, segment_keys(col("line"), max_edits)
    )
    occurrences = materialize(
        _explode_lines(texts).select(
            "place", digest("line").alias("digest"), segments.alias("keys")
        )
    )
    distinct_lines = materialize(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("keys").alias("keys"),
        )
    )

    near_duplicates = find_near_duplicate_lines(
        _find_candidate_lines(texts, distinct_lines), max_edits
    )
    flagged = LookupTable.of(
        near_duplicates.selectExpr("place AS first", "true AS is_near")
    ).join(distinct_lines, "first", how="left")
    duplicates = LookupTable.of(
        flagged.filter("copies > 1 OR is_near").select("digest", "first", "is_near")
    )
    removals = (
        duplicates.join(occurrences, "digest")
        .filter("place != first OR is_near")
        .groupBy(col("place.doc").alias("doc"))
        .agg(
            collect_set("place.number").alias("numbers"),
            size(collect_set(expr("if(place = first, place.number, NULL)"))).alias(
                "n_near"
            ),
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text = col(text_column)
        return {
            text_column: when(removal.isNull(), text).otherwise(
                _remove_lines(text, removal["numbers"])
            ),
            "n_removed_lines": coalesce(array_size(removal["numbers"]), lit(0)),
            "n_near_lines": coalesce(removal["n_near"], lit(0)),
        }

    return LookupTable.of(removals, 4 * size("numbers")).attach(
        docs, doc_key, build_output_columns
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank line, with its position in the corpus as ``place``."""
    numbered_lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("number", "padded")
    )
    return _trim_and_locate_lines(numbered_lines, col("padded")).filter(
        col("line") != ""
    )


def _trim_and_locate_lines(lines: DataFrame, raw_line: Column) -> DataFrame:
    return lines.select(
        struct("doc", "number").alias("place"),
        btrim(raw_line, lit(_TRIM_CHARS)).alias("line"),
    )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the first occurrence and text of each line that shares a segment key, so may be a near duplicate."""
    keys = distinct_lines.select("first", explode("keys").alias("key"))
    shared_keys = LookupTable.of(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates = shared_keys.join(keys, "key").groupBy(col("first.doc").alias("doc"))
    candidates = LookupTable.of(
        candidates.agg(collect_set("first.number").alias("numbers")),
        4 * size("numbers"),
    )
    split_texts = candidates.join(texts, "doc").select(
        "doc", "numbers", split("text", "\n").alias("lines")
    )
    numbered_lines = split_texts.withColumn("number", explode("numbers"))
    return _trim_and_locate_lines(
        numbered_lines, col("lines")[col("number")]
    ).distinct()


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
