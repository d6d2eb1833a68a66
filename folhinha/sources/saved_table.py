"""Parquet or CSV tables updated with the write-audit-publish pattern.

Overwriting a directory deletes the old data before the new data exists. Instead, a job writes to a
staging directory and validates the output, then commits by moving the old files out and the new
ones in. The table remains a plain directory that any tool can read.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from folhinha.plans.partitioning import get_shuffle_partitions
from folhinha.sources.files import FileSystemClient

BUCKET = "bucket"

_OUTGOING_MANIFEST = "outgoing.json"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedTable:
    """A table at ``path``, used by one job at a time. Other readers use the directory directly.

    A job that fails before the commit leaves the table unchanged. An interrupted commit is
    completed the next time the table is used. Nothing is deleted: replaced files are moved to
    ``PATH.work/replaced``, which a retention policy may purge at any time.

    Attributes:
        schema: An explicit schema, which avoids schema inference on every read.
        partition_by: The partition column.
        bucket_by: Alternatively, a column to hash into the ``bucket`` partition column. The bucket
            count is the session's shuffle partition count when the table was first written.
        file_format: Any Spark file format, read and written with ``options``.
        subfolder: Set by ``side_table``.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: str | None = None
    bucket_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    subfolder: str = "."

    def side_table(
        self, name: str, schema: str | None = None, **layout: str
    ) -> SavedTable:
        """Return an auxiliary table stored and committed with this one, hidden from its readers."""
        return SavedTable(
            self.spark, self.path, schema, subfolder=f"_kept/{name}", **layout
        )

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return not self.is_empty() or self._files.exists(f"{self._folder}/_SUCCESS")

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        self._switch()
        return not self._entries()

    def note(self, name: str) -> str | None:
        """Read the table's metadata file ``name``, or return None if it does not exist."""
        self._switch()
        return self._files.read_text(f"{self.path}/_kept/{name}")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. Partitions that no row of ``near`` maps to may be pruned.

        The result is valid until the next commit. A table with an explicit schema reads as empty
        until it is first written.
        """
        self._switch()
        entries = self._entries()
        if near is not None and len(entries) > 1:
            entries = sorted(self._folders_of(near).intersection(entries))
        return self._load(self._folder, entries, self.schema)

    def replace(
        self, df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table's data and schema, unless ``audit`` raises on the staged data."""
        with self.change() as change:
            staged = change.replace(self, df)
            if audit:
                audit(staged)

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage writes to this table and its side tables, then commit all of them or none."""
        self._switch()
        change = StagedChange(f"{self._work}/staged/{uuid.uuid4().hex}")
        yield change
        self._files.write_text(
            f"{change.folder}/{_OUTGOING_MANIFEST}", json.dumps(change.outgoing)
        )
        self._files.move(change.folder, f"{self._work}/ready")
        self._switch()
        _LOG.info("changed %s", self.path)

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.path)

    @cached_property
    def _buckets(self) -> int:
        return int(self.note("buckets.txt") or get_shuffle_partitions(self.spark))

    @property
    def _folder(self) -> str:
        return self.path if self.subfolder == "." else f"{self.path}/{self.subfolder}"

    @property
    def _work(self) -> str:
        return f"{self.path.rstrip('/')}.work"

    @property
    def _split(self) -> dict[str, Column]:
        """The partition column's name and expression, or an empty dict if unpartitioned."""
        if self.bucket_by:
            key = col(self.bucket_by).cast("long")
            return {BUCKET: pmod(F.hash(key), lit(self._buckets))}
        return {self.partition_by: col(self.partition_by)} if self.partition_by else {}

    def _entries(self, directory: str | None = None) -> list[str]:
        """List the data files and partition directories, ignoring any other entries."""
        names = self._files.names(directory or self._folder)
        return [name for name in names if name.startswith("part-") or "=" in name]

    def _folders_of(self, df: DataFrame) -> set[str]:
        ((name, expr),) = self._split.items()
        return {f"{name}={value}" for (value,) in df.select(expr).distinct().collect()}

    def _load(
        self, root: str, entries: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        if not entries and schema is None:
            raise FileNotFoundError(f"no table has been saved at {root}")
        if not entries:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{root}/{name}" for name in entries if "=" in name] or root
        reader = self.spark.read.options(
            basePath=root, pathGlobFilter="part-*", **self.options
        )
        df = reader.load(paths, self.file_format, schema)
        return df.drop(BUCKET) if self.bucket_by else df

    def _switch(self) -> None:
        """Commit the pending change, if any. Every step is safe to retry after a failure."""
        fs, ready_dir = self._files, f"{self._work}/ready"
        if not fs.exists(ready_dir):
            return
        archive_dir = f"{self._work}/replaced/{uuid.uuid4().hex}"
        if manifest := fs.read_text(f"{ready_dir}/{_OUTGOING_MANIFEST}"):
            for name in json.loads(manifest):
                if fs.exists(f"{self.path}/{name}"):
                    fs.move(f"{self.path}/{name}", f"{archive_dir}/{name}")
            fs.move(
                f"{ready_dir}/{_OUTGOING_MANIFEST}",
                f"{archive_dir}/_{_OUTGOING_MANIFEST}",
            )
        self._move_in(f"{ready_dir}/incoming", self.path)
        fs.move(ready_dir, f"{archive_dir}/_staged")

    def _move_in(self, source: str, destination: str) -> None:
        """Move a file or directory, merging recursively if the destination already exists."""
        if not self._files.exists(destination):
            self._files.move(source, destination)
        elif not source.endswith("/_SUCCESS"):
            for name in self._files.names(source):
                self._move_in(f"{source}/{name}", f"{destination}/{name}")


@dataclass(frozen=True)
class StagedChange:
    """Writes staged in ``folder``. Each write returns its staged data, valid until the commit."""

    folder: str
    outgoing: list[str] = field(default_factory=list)

    def append(self, table: SavedTable, df: DataFrame) -> DataFrame:
        """Stage an append of ``df`` to the table."""
        staging_dir = f"{self.folder}/incoming/{table.subfolder}".removesuffix("/.")
        writer = df.withColumns(table._split).write.partitionBy(*table._split)
        writer.save(staging_dir, table.file_format, mode="append", **table.options)
        if table.bucket_by and not table.note("buckets.txt"):
            self.note(table, "buckets.txt", str(table._buckets))
        return table._load(staging_dir, table._entries(staging_dir), df.schema)

    def replace(self, table: SavedTable, df: DataFrame) -> DataFrame:
        """Stage an overwrite of the table's data and schema."""
        self.outgoing.extend(f"{table.subfolder}/{name}" for name in table._entries())
        return self.append(table, df)

    def update(
        self,
        table: SavedTable,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite only the partitions that ``near`` maps to, applying ``transform`` to them."""
        affected = table._folders_of(near)
        partitions = [name for name in table._entries() if name in affected]
        self.outgoing.extend(f"{table.subfolder}/{name}" for name in partitions)
        df = table._load(table._folder, partitions, table.schema)
        return self.append(table, transform(df).select(*df.columns)) if affected else df

    def note(self, table: SavedTable, name: str, text: str) -> None:
        """Stage a small metadata file. Later writes to ``name`` in the same change are ignored."""
        if f"_kept/{name}" not in self.outgoing:
            self.outgoing.append(f"_kept/{name}")
            table._files.write_text(f"{self.folder}/incoming/_kept/{name}", text)
