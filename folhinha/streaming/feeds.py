"""A landing directory of Parquet files, read as a stream by a scheduled job."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from folhinha.functions.numbers import quotient
from folhinha.plans.lineage import new_scratch_path
from folhinha.sources.files import FileSystemClient

StreamJob = Callable[[DataFrame], DataStreamWriter]

DEFAULT_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Feed:
    """A streaming file source that reads ``inbox`` recursively, paired with one job's checkpoint.

    Attributes:
        schema: The schema of the files, as a DDL string.
        checkpoint: The checkpoint location. It must not be shared between jobs.
        batch_bytes: The limit on input bytes per micro-batch.
    """

    spark: SparkSession
    inbox: str
    schema: str
    checkpoint: str
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def read(self) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        FileSystemClient(self.spark, self.inbox).create_folder(self.inbox)
        return _file_stream(self.spark, self.inbox, self.schema, self.batch_bytes)

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to the landing directory."""
        df.write.parquet(f"{self.inbox}/{uuid.uuid4().hex}")

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Resume a job from the checkpoint, process all available data, and stop."""
        _run_once(writer, self.checkpoint)


def backfill(
    spark: SparkSession, table: str, schema: str, job: StreamJob, runs: int = 3
) -> None:
    """Replay historical data from a Parquet file or directory through a job, reading it in place.

    Spark never splits a file across micro-batches, so each of the ``runs`` processes the next row
    range of every file. The job stops after each run and restarts from its saved state. A failed
    backfill is safe to rerun, and a ``Feed`` can continue from where it ends.
    """
    row_index = col("_metadata.row_index")
    (max_row_index,) = (
        spark.read.schema(schema).parquet(table).agg(F.max(row_index)).first()
    )
    # File streams need a directory or glob, so wrap the name in a glob that matches only itself.
    parent_dir, _, name = table.rstrip("/").rpartition("/")
    history = _file_stream(
        spark, f"{parent_dir}/{{{name}}}", schema, DEFAULT_BATCH_BYTES
    )
    for run in range(runs):
        chunk = history.filter(
            quotient(row_index * runs, (max_row_index or 0) + 1) == run
        )
        _run_once(job(chunk), new_scratch_path(spark, "backfill"))


def _file_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        # By default, Spark skips files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(path, recursiveFileLookup=True)
    )


def _run_once(writer: DataStreamWriter, checkpoint: str) -> None:
    writer = writer.trigger(availableNow=True).option("checkpointLocation", checkpoint)
    writer.start().awaitTermination()
