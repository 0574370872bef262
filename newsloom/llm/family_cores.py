"""Avoid all-pairs comparison within very large groups of near-duplicates.

Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of a
common centre all match each other. Their links can be counted without pairwise comparison.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, when, xxhash64

from newsloom.llm.lookup import LookupTable
from newsloom.llm.shingle_sets import ShingleSets
from newsloom.operators.ranking import top_n_per_group
from newsloom.session import materialize

# A family's centre is the majority vote of this many sampled members. The choice affects only performance.
_CONSENSUS_SAMPLE_SIZE = 15


def flag_core_members(
    members: DataFrame, width: int, threshold: Fraction, min_members: int
) -> DataFrame:
    """Add ``in_core`` to materialized ``(family, text)`` rows. Only families above ``min_members`` have a core."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = ShingleSets.of_texts(sample["text"].combine_chunks(), width).majority()
        return pa.table({"family": sample["family"][:1], "centre": [centre.tobytes()]})

    @arrow_udf("boolean")
    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(texts, width)
        is_near = np.zeros(len(texts), bool)
        for row in np.flatnonzero(sets.sizes):
            centre = np.frombuffer(centres[row].as_py(), np.uint64)
            n_shared = len(np.intersect1d(sets[row], centre, assume_unique=True))
            is_near[row] = 2 * n_shared >= (1 + threshold) * (
                len(sets[row]) + len(centre) - n_shared
            )
        return pa.array(is_near)

    large_families = LookupTable.of(
        members.groupBy("family").count().filter(col("count") > min_members)
    )
    if large_families.rows.isEmpty():
        return members.withColumn("in_core", lit(False))
    samples = top_n_per_group(
        large_families.join(members, "family"),
        ["family"],
        [xxhash64("text")],
        _CONSENSUS_SAMPLE_SIZE,
    )
    centres = samples.groupBy("family").applyInArrow(
        compute_centre, "family bigint, centre binary"
    )
    with_centres = LookupTable.of(centres, length("centre")).join(
        members, "family", how="left"
    )
    in_core = is_near_centre(when(col("centre").isNotNull(), col("text")), "centre")
    return materialize(with_centres.withColumn("in_core", in_core).drop("centre"))


def count_core_links(members: DataFrame) -> DataFrame:
    """Return each core member's ``vertex``, its core's ``anchor`` and its number of ``links`` within the core."""
    core_df = members.filter("in_core")
    cores = LookupTable.of(
        core_df.groupBy("family").agg(
            F.min("vertex").alias("anchor"), F.sum("copies").alias("rows")
        )
    )
    return cores.join(core_df, "family").select(
        "vertex", "anchor", (col("rows") - col("copies")).alias("links")
    )
