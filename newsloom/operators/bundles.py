"""Block-wise all-pairs comparison without materializing a copy of the data for each pair.

Rows are sorted, range-partitioned into bundles of bounded size and materialized once, with each
bundle serialized as a single value. A Cartesian join then reads the bundles in pairs, so it needs
no shuffle or further writes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.session import materialize

BUNDLE_ROWS = 65_536
PIECE_ROWS = 4096
# Split even moderately sized inputs into enough bundles to use several cores.
_MIN_BUNDLES = 7

ALL_PAIRS = "true"
UNORDERED_PAIRS = "number <= other_number"
OVERLAPPING_KEY_RANGES = "lowest <= other_highest AND other_lowest <= highest"


class Bundle(NamedTuple):
    """A contiguous range of sorted rows. Bundles are numbered in sort order."""

    number: int
    rows: pa.Table


def pack(
    df: DataFrame, sort_cols: Sequence[str], rows_per_bundle: int | None = None
) -> DataFrame:
    """Materialize ``df`` as serialized bundles of up to roughly ``rows_per_bundle`` rows.

    Each bundle records the minimum and maximum of the first sort column. ``df`` is scanned several times.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            sort_keys = [(name, "ascending") for name in sort_cols]
            batch = pa.concat_batches(non_empty_batches).sort_by(
                sort_keys, null_placement="at_start"
            )
            keys = batch[sort_cols[0]]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            min_key = keys.take([0])
            max_key = keys.take([len(keys) - 1])
            yield pa.record_batch(
                {
                    "lowest": min_key,
                    "highest": max_key,
                    "packed": [sink.getvalue().to_pybytes()],
                }
            )

    n_rows = max(df.count(), 1)
    key_type = df.schema[sort_cols[0]].dataType.simpleString()
    n_bundles = math.ceil(
        max(
            n_rows / (rows_per_bundle or BUNDLE_ROWS),
            min(_MIN_BUNDLES, n_rows / PIECE_ROWS),
        )
    )
    partitioned = df.repartitionByRange(n_bundles, *sort_cols)
    bundles = partitioned.mapInArrow(
        serialize_partition, f"lowest {key_type}, highest {key_type}, packed binary"
    )
    return materialize(bundles.withColumn("number", spark_partition_id()))


def compare_bundles(
    left: DataFrame,
    right: DataFrame,
    condition: str,
    kernel: Callable[[Bundle, Bundle], pa.Table | dict],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each bundle pair matching the join ``condition``. It must return the ``schema`` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def deserialize_bundle(number: pa.Scalar, payload: pa.Scalar) -> Bundle:
        return Bundle(
            number.as_py(), pa.ipc.open_stream(payload.as_buffer()).read_all()
        )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                result = pa.table(
                    kernel(deserialize_bundle(*pair[:2]), deserialize_bundle(*pair[2:]))
                )
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches(BUNDLE_ROWS)

    prefixed_right = right.toDF(*(f"other_{name}" for name in right.columns))
    pairs = left.join(prefixed_right.hint("shuffle_replicate_nl"), expr(condition))
    return pairs.select("number", "packed", "other_number", "other_packed").mapInArrow(
        apply_kernel, schema
    )


def iter_key_chunks(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each run of equal ``keys`` in chunks of at most ``PIECE_ROWS``."""
    for start, stop in pairwise(
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
    ):
        if start < stop:
            yield from np.array_split(
                np.arange(start, stop), math.ceil((stop - start) / PIECE_ROWS)
            )
