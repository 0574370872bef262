"""The output directory for a job's tables, models and reports."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.functions.matrices import to_arrow_lists, to_dense_matrix
from newsloom.session import get_shared_checkpoint_dir

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "published"
# Escape quotes by doubling and fix the line separator so backslashes, carriage returns and padding round-trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose header must match ``schema``. Empty fields become null."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files at ``path``."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


@dataclass(frozen=True)
class JobFolder:
    """Named outputs under one root directory, on any file system that Spark can write to.

    Data in a caller-supplied directory is never deleted: writing to an existing output raises an
    error. Outputs are overwritten only in a per-run directory created by ``fresh``.
    """

    spark: SparkSession
    root: str
    mode: str = "errorifexists"

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> JobFolder:
        """Return a unique directory for one run of the job, under the shared checkpoint directory."""
        folder = cls(
            spark,
            f"{get_shared_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}",
            mode="overwrite",
        )
        log.info("%s writes to %s", job_name, folder.root)
        return folder

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> JobFolder:
        return JobFolder(self.spark, self.path(name), self.mode)

    def new_attempt(self) -> JobFolder:
        """Return a unique attempt subdirectory, so that interrupted work can be retried."""
        return self.child(f"attempt-{uuid.uuid4().hex[:12]}")

    def finished_attempt(self, last_output: str) -> JobFolder | None:
        """Return the attempt that committed ``last_output``, or None if there is none."""
        attempts = (
            self.child(name) for name in self.names() if name.startswith("attempt-")
        )
        return next((attempt for attempt in attempts if attempt.has(last_output)), None)

    @contextmanager
    def publishing(self) -> Iterator[JobFolder]:
        """Yield a new run subdirectory, which is published as ``current`` only if the block succeeds."""
        last_run_number = max(
            (int(name.split("-")[1]) for name in self._runs()), default=0
        )
        run = self.child(f"run-{last_run_number + 1:08d}-{uuid.uuid4().hex[:12]}")
        yield run
        run.write_figures(_PUBLISHED_MARKER, {"Run": run.root})

    def current(self) -> JobFolder | None:
        """Return the latest published run, or None if there is none."""
        return next(
            (
                run
                for run in map(self.child, reversed(self._runs()))
                if run.has(_PUBLISHED_MARKER)
            ),
            None,
        )

    def names(self) -> list[str]:
        """List the entries directly under the root, including incomplete outputs."""
        file_system, root = self._locate(self.root)
        if not file_system.exists(root):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the root."""
        file_system, root = self._locate(self.root)
        return file_system.getContentSummary(root).getLength()

    def has(self, name: str) -> bool:
        """Return whether output ``name`` has a ``_SUCCESS`` marker. Partial writes do not count."""
        file_system, marker = self._locate(f"{self.path(name)}/_SUCCESS")
        return file_system.exists(marker)

    def write_table(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so downstream steps avoid recomputing it."""
        df.write.parquet(self.path(name), mode=self.mode, compression=compression)
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        writer = df.write.options(**CSV_OPTIONS)
        writer.csv(
            self.path(name), mode=self.mode, compression=compression, emptyValue=""
        )

    def write_json(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        """Write ``df`` as JSON Lines, including null fields."""
        df.write.json(
            self.path(name),
            mode=self.mode,
            compression=compression,
            ignoreNullFields=False,
        )

    def write_lines(self, name: str, lines: DataFrame) -> None:
        """Write a single-column DataFrame as text, preserving row order across part files."""
        lines.write.mode(self.mode).text(self.path(name))

    def write_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a small set of metrics and write them as 'key: value' lines."""
        lines = [f"{key}: {value}" for key, value in metrics.items()]
        log.info("%s: %s", name, "; ".join(lines))
        report = pa.table({"line": pa.array(lines, pa.string())})
        self.write_lines(name, self.spark.createDataFrame(report).coalesce(1))

    def write_matrix(self, name: str, matrix: np.ndarray) -> None:
        """Write model parameters, such as centroids or components, with one row per vector."""
        table = pa.table(
            {"position": np.arange(len(matrix)), "vector": to_arrow_lists(matrix)}
        )
        self.write_table(name, self.spark.createDataFrame(table).coalesce(1))

    def read_matrix(self, name: str) -> np.ndarray:
        table = self.read_table(name, "position bigint, vector array<double>").toArrow()
        return to_dense_matrix(table.sort_by("position")["vector"])

    def _runs(self) -> list[str]:
        return [name for name in self.names() if re.match(r"run-[0-9]+-", name)]

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
