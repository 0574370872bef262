"""Single-pass tree aggregation of a vector column into a few model-sized arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from newsloom.functions.matrices import to_dense_matrix

FAN_IN = 32
_POINTS_PER_CHUNK = 1024
_PARTIAL_SCHEMA = "partial binary"
_BATCH_COLUMN = "packed_batch"

BatchAggregator = Callable[..., Sequence[np.ndarray]]


def pack_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into one row. Cache the result to avoid reconversion in ``reduce_features``."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({_BATCH_COLUMN: [pickle.dumps(batch, protocol=5)]})

    return df.mapInArrow(serialize_batches, f"{_BATCH_COLUMN} binary")


def reduce_features(
    df: DataFrame,
    aggregate: BatchAggregator,
    combine: np.ufunc = np.add,
    extra_cols: Sequence[str] = (),
) -> list[np.ndarray]:
    """Apply ``aggregate`` to every batch of ``df.features`` and combine the arrays it returns.

    The columns in ``extra_cols`` are passed as additional arguments. Each task combines its own
    batches, then the partial results are tree-reduced, so no process receives much more than
    ``FAN_IN`` of them. Returns an empty list for empty input.
    """
    columns = ["features", *extra_cols]
    is_packed = df.columns == [_BATCH_COLUMN]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if is_packed:
            batches = (
                pickle.loads(blob.as_buffer()).select(columns)
                for batch in batches
                for blob in batch[_BATCH_COLUMN]
            )
        results = (aggregate(*batch.columns) for batch in batches if batch.num_rows)
        return _serialize_partial(_combine_partials(results, combine))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_partial(
            _combine_partials(_deserialize_partials(batches), combine)
        )

    partials = (df if is_packed else df.select(columns)).mapInArrow(
        aggregate_batches, _PARTIAL_SCHEMA
    )
    n_tasks = df.rdd.getNumPartitions()
    while n_tasks > FAN_IN:
        n_tasks = -(-n_tasks // FAN_IN)
        shuffled = partials.withColumn("task", spark_partition_id()).repartition(
            n_tasks, "task"
        )
        partials = shuffled.sortWithinPartitions("task").mapInArrow(
            merge_partials, _PARTIAL_SCHEMA
        )
    return _combine_partials(
        _deserialize_partials(partials.toArrow().to_batches()), combine
    )


def reduce_points(
    points: DataFrame, aggregate: BatchAggregator, combine: np.ufunc = np.add
) -> list[np.ndarray]:
    """Run ``reduce_features`` on dense points, passing ``aggregate`` matrices that fit in the CPU cache."""

    def aggregate_chunks(features: pa.Array) -> list[np.ndarray]:
        chunks = (
            features.slice(start, _POINTS_PER_CHUNK)
            for start in range(0, len(features), _POINTS_PER_CHUNK)
        )
        return _combine_partials(
            (aggregate(to_dense_matrix(chunk)) for chunk in chunks), combine
        )

    return reduce_features(points, aggregate_chunks, combine)


def _combine_partials(
    partials: Iterable[Sequence[np.ndarray]], combine: np.ufunc
) -> list[np.ndarray]:
    totals: list[np.ndarray] = []
    for partial in partials:
        totals = list(map(combine, totals, partial)) if totals else list(partial)
    return totals


def _serialize_partial(arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if arrays:
        yield pa.record_batch({"partial": [pickle.dumps(arrays, protocol=5)]})


def _deserialize_partials(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    return (
        pickle.loads(partial.as_buffer())
        for batch in batches
        for partial in batch["partial"]
    )
