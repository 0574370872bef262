"""On-disk token id storage: fixed-size blocks, split into byte or bit planes, compressed and indexed.

A store is a folder with two tables. Each row of ``frames`` holds the token ids of consecutive whole
documents. Its ``data`` is a sequence of chunks, each containing the compressed planes of one block;
only the last block of a frame may be partial. ``chunk_index`` records the offset of every chunk and
plane, so any token range can be read without decompressing the rest. ``layout`` is written last and
marks the store as complete. Parquet is only a container format: it lets Spark commit the files
exactly once on any file system, even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.functions.vectors import constant_array
from newsloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_slices,
)
from newsloom.llm.bit_planes import PLANE_BITS, PlaneCodec
from newsloom.llm.columns import sanitize_text
from newsloom.llm.text_encoder import TextEncoder
from newsloom.sources.folder import JobFolder

_FRAME_SCHEMA = (
    "ids_before bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>,"
    " chunk_index array<struct<first_id: bigint, n_ids: int, plane_offsets: array<bigint>>>, data binary"
)
_LAYOUT_SCHEMA = "plane_bits int, part_starts array<bigint>"
_ROW_GROUP_BYTES = 32 << 20
_ENCODE_SLICE_MULTIPLIER = 6


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. ``part_starts`` holds the global token offset of each partition."""

    folder: JobFolder
    plane_bits: int
    part_starts: list[int]

    @classmethod
    def open(cls, folder: JobFolder) -> TokenStore:
        return cls(folder, *folder.read_table("layout", _LAYOUT_SCHEMA).first())

    def frames(self) -> DataFrame:
        """Return the stored frames, with each frame's global token offset as ``start``."""
        frames_df = self.folder.read_table("frames", f"{_FRAME_SCHEMA}, part int")
        partition_offset = constant_array(self.part_starts, "bigint")[col("part")]
        return frames_df.withColumn("start", partition_offset + col("ids_before"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) per document."""
        plane_bits = self.plane_bits

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = PlaneCodec(plane_bits)
            for frame in _iter_rows(batches):
                ids = np.concatenate(
                    [_read_chunk(codec, frame, chunk) for chunk in frame["chunk_index"]]
                )
                offsets = lengths_to_offsets(frame["doc_lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                        "start": frame["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            ids[start:stop].tobytes()
                            for start, stop in pairwise(offsets)
                        ],
                    }
                )

        return self.frames().mapInArrow(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at positions ``[start, stop)``, as one ``(start, ids)`` row per overlapping chunk."""
        plane_bits = self.plane_bits

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = PlaneCodec(plane_bits)
            for frame in _iter_rows(batches):
                for chunk in frame["chunk_index"]:
                    chunk_offset = frame["start"] + chunk["first_id"]
                    local_start = max(start - chunk_offset, 0)
                    local_stop = min(stop - chunk_offset, chunk["n_ids"])
                    if local_start < local_stop:
                        ids = _read_chunk(codec, frame, chunk)[local_start:local_stop]
                        yield pa.record_batch(
                            {
                                "start": [chunk_offset + local_start],
                                "ids": [ids.tobytes()],
                            }
                        )

        # The predicate on ``part`` is pushed down to the Parquet reader, which skips the other files.
        partition_range = (
            np.searchsorted(self.part_starts, [start, stop], side="right") - 1
        )
        overlaps_range = col("part").between(*partition_range.tolist()) & expr(
            f"start < {stop} AND start + n_ids > {start}"
        )
        return (
            self.frames()
            .where(overlaps_range)
            .mapInArrow(decode_range, "start bigint, ids binary")
        )


def write_token_store(
    docs: DataFrame,
    folder: JobFolder,
    tokenizer_path: str,
    eos_token_id: int,
    block_size: int = 65_536,
    plane_bits: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each full text, append ``eos_token_id``, and write to a new ``folder`` in document id order.

    ``tokenizer_path`` points to a definition for the tokenizers library and is read on the driver.
    ``plane_bits`` is 8 for byte planes or 1 for bit planes.

    A null or empty text is stored as just the EOS token. Rows are not deduplicated: rows with the
    same id are ordered by a hash of their text, and rows with a null id come last.
    """
    if plane_bits not in PLANE_BITS:
        raise ValueError(f"A plane has one of {PLANE_BITS} bits, not {plane_bits}.")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(spark, TextEncoder, definition)
    frame_schema = to_arrow_schema(StructType.fromDDL(_FRAME_SCHEMA))

    def build_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PlaneCodec(plane_bits)
        eos_bytes = np.uint32(eos_token_id).tobytes()
        ids_before = 0
        for batch in _encode_frames(batches, get_encoder()):
            encoded = [document + eos_bytes for document in batch["ids"].to_pylist()]
            ids = np.frombuffer(b"".join(encoded), np.uint32)
            frame = {
                "ids_before": ids_before,
                "n_ids": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": [len(document) // ids.itemsize for document in encoded],
                **_pack_chunks(codec, ids, block_size),
            }
            yield pa.RecordBatch.from_pylist([frame], frame_schema)
            ids_before += len(ids)

    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    frames = sorted_texts.mapInArrow(build_frames, _FRAME_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    frames.write.options(**options).parquet(folder.path("frames"), compression="none")

    partition_sizes = dict(
        folder.read_table("frames", "part int, n_ids bigint")
        .groupBy("part")
        .sum("n_ids")
        .collect()
    )
    partition_offsets = list(
        accumulate(
            (
                partition_sizes.get(part, 0)
                for part in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    layout_columns = [
        lit(plane_bits).alias("plane_bits"),
        constant_array(partition_offsets, "bigint").alias("part_starts"),
    ]
    folder.write_table(
        "layout", spark.range(0, 1, numPartitions=1).select(layout_columns)
    )
    return TokenStore.open(folder)


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    """Yield one ``(doc_id, ids)`` batch per frame. Text is encoded in larger slices to deduplicate more words."""
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _ENCODE_SLICE_MULTIPLIER)
    ):
        encoded = pa.record_batch(
            {"doc_id": texts["doc_id"], "ids": encoder.encode(texts["text"])}
        )
        yield from (
            encoded[row_slice] for row_slice in iter_text_slices(encoded["ids"])
        )


def _pack_chunks(codec: PlaneCodec, ids: np.ndarray, block_size: int) -> dict:
    index, data = [], bytearray()
    for start in range(0, len(ids), block_size):
        block = ids[start : start + block_size]
        planes = codec.pack(block)
        offsets = list(accumulate(map(len, planes), initial=len(data)))
        index.append({"first_id": start, "n_ids": len(block), "plane_offsets": offsets})
        data += b"".join(planes)
    return {"chunk_index": index, "data": bytes(data)}


def _read_chunk(codec: PlaneCodec, frame: dict, chunk: dict) -> np.ndarray:
    planes = [
        frame["data"][start:stop] for start, stop in pairwise(chunk["plane_offsets"])
    ]
    return codec.unpack(planes, chunk["n_ids"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
