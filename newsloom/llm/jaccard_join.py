"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated first. The rest are compared in tiles: pairs of size-bounded blocks
from one candidate group (``family``) and the same or adjacent size bands, so each candidate pair is
compared exactly once. A tile prunes pairs with bitmap signatures, intersects the remaining ones, and
returns one row per linked set. Pairs are never materialized as rows, and the dense core of a very
large group is linked without pairwise comparison.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.llm.batches import map_texts
from newsloom.llm.columns import document_key, sanitize_text
from newsloom.llm.families import find_candidate_groups, compute_blocking_keys
from newsloom.llm.family_cores import count_core_links, flag_core_members
from newsloom.llm.lookup import LookupTable
from newsloom.llm.shingle_sets import ShingleSets, find_similar_pairs
from newsloom.operators.components import connected_components, link
from newsloom.session import materialize

BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of distinct shingles; one with fewer than ``shingle_words`` words forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, computed in exact
    arithmetic on 64-bit shingle hashes. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts the other directly linked rows, including exact duplicates and
    repeated rows. A row with no words, a null text or a null id has no links and is its own component.
    """
    linked_docs = _link_documents(
        docs, threshold, shingle_words, id_column, text_column
    )
    return linked_docs.select(
        col("doc.id").alias(id_column),
        "n_shingles",
        col("earliest.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each component of ``jaccard_components``."""
    linked_docs = _link_documents(
        docs, threshold, shingle_words, id_column, text_column
    )
    duplicates = LookupTable.of(
        linked_docs.filter("doc != earliest").select("doc").distinct()
    )
    return duplicates.exclude(docs, document_key(id_column, text_column))


def _link_documents(
    docs: DataFrame, similarity: float, width: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles``, the ``earliest`` document in its component, and ``n_links``."""
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        sanitize_text(text_column).alias("text"),
    )
    with_signature = texts.select(
        "doc", _shingle_signature(texts, width, threshold).alias("profile")
    )
    signatures = materialize(
        with_signature.select(
            "doc", "profile.*", monotonically_increasing_id().alias("row")
        ).withColumn(
            "digest", when((col("n_shingles") > 0) & ~col("doc.unnamed"), col("digest"))
        )
    )

    by_digest = signatures.dropna(subset="digest").groupBy("digest")
    vertex = F.min("row").alias("vertex")
    sets = materialize(
        by_digest.agg(
            vertex,
            F.min("doc").alias("doc"),
            F.max("n_shingles").alias("size"),
            count("*").alias("copies"),
        )
    )
    groups = find_candidate_groups(
        by_digest.agg(vertex, first("keys").alias("keys")), threshold
    )
    members = (
        LookupTable.of(sets.drop("digest").join(groups, "vertex"))
        .join(texts, "doc")
        .drop("doc")
    )
    members = flag_core_members(
        materialize(members.dropDuplicates(["vertex"])), width, threshold, BLOCK_SETS
    )
    edges = _compare(_assign_tiles(members, threshold), width, threshold).union(
        count_core_links(members)
    )
    components = _resolve_components(materialize(edges), sets)

    set_results = sets.join(components, "vertex", "left").select(
        "digest",
        coalesce("earliest", "doc").alias("earliest"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    joined = LookupTable.of(set_results.filter("n_links > 0")).join(
        signatures, "digest", how="left"
    )
    return joined.selectExpr(
        "doc",
        "n_shingles",
        "coalesce(earliest, doc) AS earliest",
        "nvl(n_links, 0) AS n_links",
    )


def _shingle_signature(texts: DataFrame, width: int, threshold: Fraction) -> Column:
    def compute_signatures(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(batch, width)
        digests = pa.array(
            [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
        )
        columns = [sets.sizes, digests, compute_blocking_keys(sets, threshold)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "keys"])

    return map_texts(
        texts.sparkSession,
        "text",
        compute_signatures,
        "n_shingles bigint, digest binary, keys array<bigint>",
    )


def _assign_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each member's text to every tile of its block; ``is_left`` marks its side of the tile."""
    # Linked sets differ in size by at most a factor of 1 / threshold, so use that as the band width.
    band_width = math.log(1 / threshold) + 1e-9
    banded = members.withColumn("band", floor(log("size") / band_width))
    n_blocks = ceil(greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES))
    bands = banded.groupBy("family", "band", "in_core").agg(n_blocks.alias("n_blocks"))

    def block_key(index: Column) -> Column:
        return struct("band", "in_core", index.alias("number"))

    adjacent_bands = Window.partitionBy("family").orderBy("band").rangeBetween(-1, 1)
    band_blocks = transform(sequence(lit(0), col("n_blocks") - 1), block_key)
    neighbours = bands.withColumn(
        "partners", flatten(collect_list(band_blocks).over(adjacent_bands))
    )
    layout = neighbours.withColumn(
        "partners",
        F.filter("partners", lambda other: ~(other["in_core"] & col("in_core"))),
    )
    assigned = LookupTable.of(layout, 40 * size("partners")).join(
        banded, "family", "band", "in_core"
    )

    block = block_key(pmod(xxhash64("vertex"), "n_blocks"))
    return assigned.withColumn("partner", explode("partners")).select(
        struct(
            "family",
            least(block, "partner").alias("a"),
            greatest(block, "partner").alias("b"),
        ).alias("tile"),
        when(block != col("partner"), block < col("partner")).alias("is_left"),
        "vertex",
        "copies",
        "text",
    )


def _compare(tiles: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return, per tile and linked set, its linked row count (``links``) and local component root (``anchor``)."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        vertices = tile["vertex"].to_numpy()
        copies = tile["copies"].to_numpy()
        sets = ShingleSets.of_texts(tile["text"].combine_chunks(), width)
        if tile["is_left"].null_count:
            a, b = find_similar_pairs(sets, np.arange(len(sets)), None, threshold)
        else:
            is_left = tile["is_left"].to_numpy()
            a, b = find_similar_pairs(
                sets, np.flatnonzero(is_left), np.flatnonzero(~is_left), threshold
            )
        roots = np.arange(len(sets))
        link_counts = np.zeros(len(sets), np.int64)
        link(roots, a, b)
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        return pa.table(
            {"vertex": vertices, "anchor": vertices[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles.groupBy("tile").applyInArrow(
        compare_tile, "vertex bigint, anchor bigint, links bigint"
    )


def _resolve_components(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each linked set's ``vertex``, total ``links``, and the ``earliest`` document in its component."""
    components = connected_components(
        edges.selectExpr("vertex AS a", "anchor AS b")
    ).toDF("vertex", "component")
    link_counts = edges.groupBy("vertex").agg(F.sum("links").alias("links"))
    members = materialize(
        link_counts.join(components, "vertex").join(
            sets.select("vertex", "doc"), "vertex"
        )
    )
    earliest_docs = LookupTable.of(
        members.groupBy("component").agg(F.min("doc").alias("earliest"))
    )
    return earliest_docs.join(members, "component").select(
        "vertex", "links", "earliest"
    )
