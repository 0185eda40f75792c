"""Parquet tables with idempotent writes, so jobs can retry after a failure without losing or duplicating rows.

Every write goes to a new folder, ``commit=<number>-<kind>-<label>``, and is committed once Spark writes its
``_SUCCESS`` marker. A table is its latest snapshot plus the later increments; consecutive small increments are
compacted as they accumulate. No rows are overwritten or deleted, so readers never see a partial write. A small
manifest avoids listing the folders, which remain the source of truth if it is lost. Concurrent writers are not
supported.
"""

import json
import math
import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.workspace import resolve_hadoop_path, read_small_file, write_small_file

_COMMIT_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>snapshot|increment|since(?P<first>\d+))-(?P<label>.*)"
)


class _Commit(NamedTuple):
    """A commit covering versions ``first`` through ``number``. For a snapshot, ``first`` is 0."""

    name: str
    number: int
    first: int
    label: str

    @classmethod
    def named(cls, name: str) -> "_Commit":
        match = _COMMIT_PATTERN.fullmatch(name)
        first_version = (
            0 if match["kind"] == "snapshot" else int(match["first"] or match["number"])
        )
        return cls(name, int(match["number"]), first_version, match["label"])


class StoredTable:
    """A versioned Parquet table in ``folder``.

    If ``schema`` is omitted, it is taken from the first write and the table cannot be read until then.
    Compaction sorts by ``cluster_by`` to enable data skipping for filters on those columns.
    """

    COMPACTED_AT_ONCE = 16
    MAX_COMPACTED_BYTES = 4 * 2**30

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        *,
        cluster_by: Sequence[str] = (),
        compacts: bool = True,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema = None if schema is None else StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self.compacts = compacts

    def read(
        self, labels: Collection[str] | None = None, without: str = ""
    ) -> DataFrame:
        """Read the current version of the table, or the previous one if the latest commit is labeled ``without``.

        If ``labels`` is given, skip increments that contain none of the writes with those labels.
        """
        commits = self._current(without)
        if labels is not None:
            compacted = set(labels).difference(commit.label for commit in commits)
            versions = [
                0,
                *(
                    int(read_small_file(self.spark, self._marker(label)) or 0)
                    for label in compacted
                ),
            ]
            commits = [
                c
                for c in commits
                if c.label in labels or any(c.first <= v <= c.number for v in versions)
            ]
        return self._rows_of(commits)

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the schema of the first write."""
        if self._schema is None:
            if not (
                schema_json := read_small_file(self.spark, f"{self.folder}/schema.json")
            ):
                raise FileNotFoundError(f"nothing has been written to {self.folder}")
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``. This is a no-op if ``label`` is non-empty and already committed."""
        if not self.holds(label):
            while commits := self._due_for_compaction():
                self._write(
                    self._arranged(self._rows_of(commits)),
                    f"since{commits[-1].first}",
                    "",
                )
            self._write(rows, "increment", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``. This is a no-op if ``label`` is non-empty and already committed."""
        if not self.holds(label):
            self._write(rows, "snapshot", label)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((commit.number for commit in self._completed()), default=0)

    def holds(self, label: str) -> bool:
        """Return whether a write with ``label`` has been committed. Always False for an empty label."""
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(f"label {label!r} cannot be part of a folder name")
        if not label:
            return False
        return any(
            commit.label == label for commit in self._completed()
        ) or self._has_file(self._marker(label))

    def labels(self) -> set[str]:
        """Return the labels of the active commits, excluding writes that have been compacted."""
        return {commit.label for commit in self._current()}

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which can be expired once no running query reads them."""
        spans = [
            range(commit.first, commit.number)
            for commit in self._current()
            if commit.first < commit.number
        ]
        return [
            self._path(commit)
            for commit in self._listed()
            if any(commit.number in span for span in spans)
        ]

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        active = self._current()
        if not active:
            # Store the schema separately, because an empty partitioned write produces no files to infer it from.
            self._schema = self._schema or rows.schema.toNullable()
            write_small_file(
                self.spark, f"{self.folder}/schema.json", self._schema.json()
            )
        elif active[0].label:
            write_small_file(
                self.spark, self._marker(active[0].label), str(active[0].number)
            )
        next_version = (
            max(
                (commit.number for commit in self._manifest() or self._listed()),
                default=0,
            )
            + 1
        )
        name = f"commit={next_version:010d}-{kind}-{label}"
        write_small_file(
            self.spark,
            f"{self.folder}/manifest",
            "\n".join([name, *(c.name for c in active), "end"]),
        )
        writer = rows.to(self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.folder}/{name}", partitionBy=self.partition_by)

    def _due_for_compaction(self) -> list[_Commit]:
        """Return the latest increments if enough share a compaction level and they fit within the size limit."""
        commits = [
            commit
            for commit in self._current()[: self.COMPACTED_AT_ONCE]
            if commit.first
        ]
        levels = [
            int(math.log(commit.number - commit.first + 1, self.COMPACTED_AT_ONCE))
            for commit in commits
        ]
        is_eligible = (
            self.compacts
            and len(commits) == self.COMPACTED_AT_ONCE
            and levels[0] == max(levels)
        )
        return (
            commits
            if is_eligible and sum(map(self._size, commits)) <= self.MAX_COMPACTED_BYTES
            else []
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(self.cluster_by)
            if self.cluster_by
            else rows.hint("rebalance", *self.partition_by)
        )

    def _rows_of(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, commits)).drop("commit")

    def _current(self, without: str = "") -> list[_Commit]:
        """Return the active commits (completed and not superseded), newest first."""
        active = []
        for commit in self._completed():
            if not (without and commit.label == without) and (
                not active or commit.number < active[-1].first
            ):
                active.append(commit)
        return active

    def _completed(self) -> list[_Commit]:
        if manifest := self._manifest():
            return manifest if self._is_complete(manifest[0]) else manifest[1:]
        return list(filter(self._is_complete, self._listed()))

    def _manifest(self) -> list[_Commit]:
        """Read the manifest: the latest commit, which may be incomplete, then the commits active before it."""
        *names, footer = read_small_file(self.spark, f"{self.folder}/manifest").split(
            "\n"
        )
        return list(map(_Commit.named, names)) if footer == "end" else []

    def _listed(self) -> list[_Commit]:
        """List all commits on the file system, including incomplete ones, newest first."""
        file_system, path = resolve_hadoop_path(self.spark, self.folder)
        listing = file_system.listStatus(path) if file_system.exists(path) else []
        names = sorted((status.getPath().getName() for status in listing), reverse=True)
        return [
            _Commit.named(name) for name in names if _COMMIT_PATTERN.fullmatch(name)
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return self._has_file(f"{self._path(commit)}/_SUCCESS")

    def _has_file(self, location: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, location)
        return file_system.exists(path)

    def _size(self, commit: _Commit) -> int:
        file_system, path = resolve_hadoop_path(self.spark, self._path(commit))
        return file_system.getContentSummary(path).getLength()

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/{commit.name}"

    def _marker(self, label: str) -> str:
        """Return the path of the marker file that records a label's version once it is no longer in the manifest."""
        return f"{self.folder}/labels/label-{label}"


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key. Rows are upserted using an associative ``combine`` function.

    Rewriting a large table for every batch would cost more than the batches themselves, so they are stored as
    increments and merged at read time. The table is rewritten only once they reach the size of the snapshot.
    """

    ALWAYS_REWRITE_BYTES = 64 * 2**20
    MAX_INCREMENTS = 256

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, partition_by)
        self.combine = combine

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows matching the table schema. This is a no-op if ``label`` is non-empty and already committed."""
        if self._is_due_for_rewrite():
            self.replace(self.combine(self.read().unionByName(rows)), label)
        else:
            self.append(self.combine(rows), label)

    def merged(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self.combine(self.read()) if len(self._current()) > 1 else self.read()

    def _is_due_for_rewrite(self) -> bool:
        *delta_sizes, base_size = [
            self._size(commit) for commit in self._current()
        ] or [0]
        return len(delta_sizes) >= self.MAX_INCREMENTS or base_size <= max(
            self.ALWAYS_REWRITE_BYTES, sum(delta_sizes)
        )
