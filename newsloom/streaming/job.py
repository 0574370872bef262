"""A streaming job that writes to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsloom.session import cached
from newsloom.sources.batch_table import BatchTable


@dataclass(frozen=True)
class StreamJob:
    """Writes each micro-batch of ``changes`` to ``table``, applying the optional ``finish`` transform first.

    Writes are idempotent: on restart Spark replays the last micro-batch with the same batch ID, and
    the table commits each ID only once. Rows are upserted if the table has keys, otherwise appended.
    """

    changes: DataFrame
    table: BatchTable
    finish: Callable[[DataFrame, int], DataFrame] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if omitted, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes.writeStream.foreachBatch(self._store)
            .outputMode("update" if self.table.keys else "append")
            .option("checkpointLocation", self.table.folder.path("_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run and return the table's contents."""
        self.start().awaitTermination()
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation even if the batch is already committed, or Spark's state store misses it.
            batch_df.write.format("noop").mode("append").save()
            self.table.write(
                self.finish(batch_df, batch_id) if self.finish else batch_df, batch_id
            )
