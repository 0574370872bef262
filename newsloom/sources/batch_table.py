"""A Parquet table written in numbered batches, for sinks that must be idempotent."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from newsloom.operators.ranking import latest_per_key
from newsloom.sources.folder import JobFolder

_ROWS_DIR = "rows"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table, or an upsert table if ``keys`` are given, with one subdirectory per batch.

    A batch is visible only once committed and is never rewritten, so a job can be interrupted at any
    point and rerun. Upserts write only the changed rows and are merged on read: each key resolves to
    the row with the highest ``precedence``, by default the latest batch. Every ``snapshot_every``-th
    batch of a keyed table is a full snapshot, so readers never need to scan earlier batches.
    """

    folder: JobFolder
    schema: str
    keys: Sequence[str] = ()
    precedence: str = "batch"
    snapshot_every: int = 32

    def has_batch(self, batch: int) -> bool:
        return self._finished(batch) is not None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [batch for batch in self._started() if self.has_batch(batch)]

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as batch ``batch`` unless it is already committed. Expects at most one row per key."""
        if self.has_batch(batch):
            return
        df = df.selectExpr(
            *StructType.fromDDL(self.schema).names, f"bigint({batch}) AS batch"
        )
        if batch > 0 and self._is_snapshot(batch):
            df = self._winners(
                self._scan(self._paths_in_force(before=batch)).unionByName(df)
            )
        self.folder.child(f"batch-{batch}").new_attempt().write_table(_ROWS_DIR, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``."""
        paths = self._paths_in_force(before)
        df = self._scan(paths)
        return (self._winners(df) if self.keys and len(paths) > 1 else df).drop("batch")

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, expr(self.precedence))

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *paths
        )

    def _paths_in_force(self, before: int | None) -> list[str]:
        """Return the paths of committed batches, from the newest back to the latest snapshot."""
        paths = []
        for batch in reversed(self._started()):
            if (before is None or batch < before) and (
                attempt := self._finished(batch)
            ):
                paths.append(attempt.path(_ROWS_DIR))
                if self._is_snapshot(batch):
                    break
        return paths

    def _started(self) -> list[int]:
        matches = (re.fullmatch(r"batch-(\d+)", name) for name in self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _finished(self, batch: int) -> JobFolder | None:
        return self.folder.child(f"batch-{batch}").finished_attempt(_ROWS_DIR)

    def _is_snapshot(self, batch: int) -> bool:
        return bool(self.keys) and batch % self.snapshot_every == 0
