"""Compute weights, fingerprints and exact overlaps of sliding windows as running sums over each document.

Window contents are never materialized, so the cost does not grow with window size. The input,
``known_shingles``, has one row per occurrence of a benchmark shingle in a document, with ``doc``, the
shingle ``width``, ``position``, the document's ``n_shingles``, ``shingle``, ``weight``, and the
``sizes`` of the items that contain the shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from newsloom.llm.simhash import majority_bits, bit_votes

# Candidate windows are matched to their shingles by an equi-join on buckets of this many positions.
BUCKET_SHINGLES = 128


def find_candidate_windows(
    known_shingles: DataFrame, threshold: float, unknown_weight: int
) -> DataFrame:
    """Return the windows whose known shingles have enough weight to match, with their total ``weight``.

    A window starts at a known shingle and has the ``size`` of an item containing that shingle.
    Advancing a window to its first matching shingle loses none of its matches.
    """

    def total_weight(size: Column) -> Column:
        n_unknown = least(size, col("n_shingles") - col("position")) - col("n_known")
        return col("known_weight") + greatest(n_unknown, lit(0)) * unknown_weight

    def can_match(size: Column) -> Column:
        return col("known_weight") / total_weight(size) >= threshold

    # Upper bound: a window contains at most the known shingles from its start to the end of the document.
    suffix = _cumulative_window(["doc", "width"], desc("position"))
    starts = known_shingles.withColumns(
        {
            "n_known": count("*").over(suffix),
            "known_weight": F.sum("weight").over(suffix),
        }
    )
    starts = starts.withColumn("sizes", F.filter("sizes", can_match))

    # Edge 0 is the shingle itself; -size marks the start of a window and +size marks its end.
    edge = col("edge")
    edges = starts.withColumn(
        "edge",
        expr("explode(concat(array(0), sizes, transform(sizes, size -> -size)))"),
    )
    metrics = {
        "n_known": (edge == 0).cast("int"),
        "known_weight": when(edge == 0, col("weight")).otherwise(0),
    }
    prefix = _cumulative_window(
        ["doc", "width"], col("position") + greatest(edge, lit(0)), edge == 0
    )
    prefix_sums = edges.withColumns(
        {name: F.sum(metric).over(prefix) for name, metric in metrics.items()}
    )

    keys = ["doc", "width", "position"]
    windows = prefix_sums.filter(edge != 0).groupBy(
        *keys, "n_shingles", F.abs(edge).alias("size")
    )
    windows = windows.agg(
        *(expr(f"sum(if(edge > 0, {name}, -{name})) AS {name}") for name in metrics)
    )
    return windows.filter(can_match(col("size"))).select(
        *keys, "size", total_weight(col("size")).alias("weight")
    )


def add_fingerprints(windows: DataFrame, known_shingles: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the ``shingle_occurrence_hash`` of every known shingle in the window."""
    keys = ["doc", "width", "size"]
    events = _sliding_window_events(get_nearby_shingles(windows, known_shingles), keys)
    events = events.select(
        *keys, "position", "step", "weight", shingle_occurrence_hash().alias("feature")
    )
    votes = {
        f"vote_{bit}": vote
        for bit, vote in enumerate(bit_votes("feature", col("weight")))
    }
    vote_sums = _add_window_sums(windows, events, keys, votes)
    return vote_sums.select(
        *windows.columns, majority_bits(map(col, votes)).alias("fingerprint")
    )


def add_overlaps(candidates: DataFrame, shared_shingles: DataFrame) -> DataFrame:
    """Add ``overlap``, the exact weighted intersection of each candidate window with its ``item``.

    ``shared_shingles`` is the output of ``get_nearby_shingles`` for each item's candidates, filtered to
    the item's own shingles, with their number of ``repeats`` in it. Each shingle contributes the
    minimum of its counts in the window and in the item.
    """
    keys = ["doc", "item"]
    events = (
        _sliding_window_events(shared_shingles, keys)
        .filter("occurrence <= repeats")
        .select(*keys, "position", "step", "weight")
    )
    return _add_window_sums(candidates, events, keys, {"overlap": col("weight")})


def shingle_occurrence_hash() -> Column:
    """Hash the ``shingle`` and its 1-based ``occurrence`` number into a SimHash feature.

    Repeats become independent features, so a long run of one shingle cannot dominate the fingerprint.
    """
    return xxhash64("shingle", col("occurrence").cast("bigint"))


def get_nearby_shingles(
    windows: DataFrame, known_shingles: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the known shingles in the buckets that ``windows`` overlap, once per ``size`` and ``extra_keys``."""
    first, last = (
        floor(expr(bound) / BUCKET_SHINGLES)
        for bound in ("position", "position + size - 1")
    )
    buckets = windows.select(
        "doc",
        "width",
        "size",
        *extra_keys,
        explode(sequence(first, last)).alias("stretch"),
    )
    shingles = known_shingles.select(
        "doc", "width", first.alias("stretch"), "position", "shingle", "weight"
    )
    return buckets.distinct().join(shingles, ["doc", "width", "stretch"])


def _sliding_window_events(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """Emit the window ``position`` at which each shingle enters (``step`` 1) and leaves (-1) a sliding window.

    ``occurrence`` is the number of copies of the shingle in the window, including the one entering or leaving.
    """
    other_columns = [name for name in shingles.columns if name != "position"]
    events = shingles.selectExpr(
        *other_columns,
        "stack(2, position - size + 1, 1, position + 1, -1) AS (position, step)",
    )
    running_count = F.sum("step").over(
        _cumulative_window([*keys, "shingle"], "position", "step")
    )
    return events.withColumn(
        "occurrence", running_count + (col("step") < 0).cast("int")
    )


def _add_window_sums(
    windows: DataFrame, events: DataFrame, keys: list[str], metrics: dict[str, Column]
) -> DataFrame:
    """Add the sums of ``metrics`` over each window's shingles, computed as running totals of ``events``."""
    is_window = col("step").isNull()
    prefix = _cumulative_window(keys, "position", is_window)
    sums = {
        name: coalesce(F.sum(col("step") * metric).over(prefix), lit(0))
        for name, metric in metrics.items()
    }
    # Repartition first to keep the many metric columns out of the shuffle.
    combined = windows.unionByName(events, allowMissingColumns=True).repartition(*keys)
    return combined.withColumns(sums).filter(is_window).select(*windows.columns, *sums)


def _cumulative_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
