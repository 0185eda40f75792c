"""Stored tables of inserts, updates and deletes, loaded from captured events or from log files."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from rowtide.functions.names import QUARANTINE_FOLDER, table_folder
from rowtide.functions.sql import string_literal
from rowtide.operators.changes import explode_changes, with_json_images
from rowtide.operators.events import EventLog
from rowtide.operators.lookups import FileSet, Lookup, unseen
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, CHANGE_KEY, FILE, TABLE_KEY
from rowtide.sinks.tables import StoredTable
from rowtide.sources import log_files
from rowtide.sources.log_files import FILE_COPY_KEY
from rowtide.workspace import materialize, run_concurrently, scratch_scope

_ROWS_SCHEMA = (
    f"{EVENT_KEY_SCHEMA}, row_idx int, event_time timestamp_ntz, server_id bigint, db_name string, table_name string, "
    "op string, old_cells string, new_cells string, map_pos bigint, file_id bigint, "
    "fault string, event_bytes binary, part string"
)
# Sentinel row_idx for quarantined events, so they have a complete key like any other change.
_WHOLE_EVENT = -1
# Fall back to a full table scan when more than this many earlier writes overlap a new write's log files.
_MAX_SEARCHED = 1000


class _ChangeStore:
    """Store changes with their before and after images as JSON, partitioned by source table.

    Invalid events go to an extra partition in the same write, so a load decodes its input once and commits its
    changes and quarantined events atomically. The ``files`` table records each loaded log file with its
    validation result and load label. ``file_id`` is null for changes that came from captured events.
    """

    def __init__(self, spark: SparkSession, folder: str, compacts: bool):
        files_schema = f"{log_files.FILE_VALIDATION_SCHEMA}, label string"
        self.spark = spark
        self.folder = folder
        self.files = StoredTable(
            spark, f"{folder}/files", files_schema, compacts=compacts
        )
        self._rows = StoredTable(
            spark, f"{folder}/changes", _ROWS_SCHEMA, ["part"], compacts=compacts
        )

    def changes(self) -> DataFrame:
        """Return the changes for all source tables."""
        return (
            self._read()
            .where(col("part") != QUARANTINE_FOLDER)
            .drop("fault", "event_bytes", "part")
        )

    def changes_of(self, database: str, table: str) -> DataFrame:
        """Return the changes for one source table, pruning all other partitions."""
        partition_expr = table_folder(string_literal(database), string_literal(table))
        return (
            self._read()
            .where(f"part = {partition_expr}")
            .drop("fault", "event_bytes", "part")
        )

    def quarantine(self) -> DataFrame:
        """Return the events that could not be decoded, with their ``fault`` and raw bytes."""
        quarantined = self._read().where(col("part") == QUARANTINE_FOLDER)
        return quarantined.select(*EVENT_KEY, "file_id", "fault", "event_bytes")

    def compact(self) -> list[str]:
        """Compact the table into full-sized files in a single write and return the superseded folders."""
        self._rows.replace(_repartition_by_table(self._read()))
        return self._rows.superseded()

    def _read(self) -> DataFrame:
        return self._rows.read()

    def _record(self, files: DataFrame, label: str) -> None:
        self.files.append(
            log_files.validate_files(files).withColumn("label", lit(label)), label
        )


class ChangeTable(_ChangeStore):
    """A deduplicated change table that keeps each change from the first input containing it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, compacts=True)
        schema = "source_id bigint, log_file string, label string, streamed boolean"
        self._covered = StoredTable(
            spark, f"{folder}/covered", schema, cluster_by=["log_file"]
        )

    @scratch_scope()
    def load(self, events: DataFrame) -> None:
        """Overwrite the table with the changes in the captured events. Reruns are idempotent."""
        log = EventLog.of(events)
        self._cover(log.files, "", streamed=False)
        self._rows.replace(_repartition_by_table(_build_change_rows(log)))

    @scratch_scope()
    def add_files(self, files: DataFrame, label: str) -> None:
        """Append the changes from whole log files, unless they were already loaded under ``label``.

        A change that appears in several copies of a file is taken from the lowest ``file_id``.
        """

        def append_changes() -> None:
            rows = _build_change_rows(log_files.build_event_log(files))
            if (duplicate_files := log_files.find_duplicate_files(files)).size:
                rows = log_files.deduplicate_across_copies(
                    materialize(rows), duplicate_files, CHANGE_KEY
                )
            self._add_new(rows, files, label, streamed=False)

        run_concurrently(
            self.spark, [append_changes, partial(self._record, files, label)]
        )

    @scratch_scope()
    def add_events(self, log: EventLog, label: str) -> None:
        """Append the changes from streamed events, skipping any already stored by a batch or file load.

        The events must not overlap those passed to earlier calls.
        """
        self._add_new(_build_change_rows(log), log.files, label, streamed=True)

    @scratch_scope()
    def add_missing(self, log: EventLog, label: str) -> None:
        """Backfill missing changes from a log, deduplicating against all earlier writes."""
        self._add_new(_build_change_rows(log), log.files, label, streamed=False)

    def summary(self) -> DataFrame:
        """Return the archived and streamed change counts and the event time range per source and table."""
        return (
            self.changes()
            .groupBy("source_id", *TABLE_KEY)
            .agg(
                F.count("file_id").alias("archived_rows"),
                count_if(isnull("file_id")).alias("streamed_rows"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )

    def _add_new(
        self, rows: DataFrame, source_files: DataFrame, label: str, streamed: bool
    ) -> None:
        """Append rows that are not already stored, checking only the writes that cover the same log files."""
        if self._covered.exists():
            files = FileSet(source_files)
            overlapping = files.restrict(self._covered.read(without=label)).where(
                f"NOT (streamed AND {streamed})"
            )
            if labels := {
                row.label
                for row in overlapping.select("label")
                .distinct()
                .take(_MAX_SEARCHED + 1)
            }:
                existing_rows = files.restrict(
                    self._rows.read(labels if len(labels) <= _MAX_SEARCHED else None)
                )
                rows = unseen(rows, existing_rows, CHANGE_KEY)
        self._cover(source_files, label, streamed)
        self._rows.append(_repartition_by_table(rows), label)

    def _cover(self, source_files: DataFrame, label: str, streamed: bool) -> None:
        """Record the log files a write will cover. If the write fails, the entry only costs an extra scan."""
        files = source_files.select(*FILE).distinct()
        self._covered.append(
            files.withColumns({"label": lit(label), "streamed": lit(streamed)}), label
        )


class ArchiveMirror(_ChangeStore):
    """A change table that mirrors the latest copy of each log file in an archive.

    A load is committed when its files are recorded. Its rows are written first, so an interrupted run leaves
    nothing visible and is safe to retry. The same commit hides the rows of superseded copies.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, compacts=False)

    @scratch_scope()
    def update(self, archive: DataFrame) -> int:
        """Load the latest copy of each new or updated file in ``archive`` and return the number loaded."""
        available = archive.groupBy(*FILE).agg(F.max("file_id").alias("file_id"))
        loaded = (
            self.files.read().groupBy(*FILE).agg(F.max("file_id").alias("loaded_id"))
        )
        pending = (
            available.join(loaded, list(FILE), "left")
            .where("loaded_id IS NULL OR loaded_id < file_id")
            .select(*FILE_COPY_KEY)
        )
        count, min_id, max_id = pending.selectExpr(
            "count(*)", "min(file_id)", "max(file_id)"
        ).first()
        if count:
            # The range filter is pushed down to Parquet to skip the contents of files that landed earlier.
            files = Lookup(pending, FILE_COPY_KEY).join(
                archive.where(col("file_id").between(min_id, max_id)), "left_semi"
            )
            label = uuid.uuid4().hex
            self._rows.append(
                _repartition_by_table(
                    _build_change_rows(log_files.build_event_log(files))
                ),
                label,
            )
            self._record(files, label)
        return count

    def _read(self) -> DataFrame:
        rows = self._rows.read(self.files.labels())
        return Lookup(
            log_files.find_superseded_copies(self.files.read()), FILE_COPY_KEY
        ).join(rows, "left_anti")


def _repartition_by_table(rows: DataFrame) -> DataFrame:
    """Rebalance rows by source table to avoid writing one small file per task and table."""
    return rows.hint("rebalance", "part")


def _build_change_rows(log: EventLog) -> DataFrame:
    partition_expr = (
        f"if(fault IS NULL, {table_folder()}, '{QUARANTINE_FOLDER}') AS part"
    )
    events = log.changes_and_faults().selectExpr("*", partition_expr)
    passthrough_cols = (
        "event_time",
        "server_id",
        "table_map.map_pos",
        "file_id",
        "fault",
        "event_bytes",
        "part",
    )
    return with_json_images(
        explode_changes(events, *passthrough_cols, keep_empty=True).fillna(
            _WHOLE_EVENT, ["row_idx"]
        )
    )
