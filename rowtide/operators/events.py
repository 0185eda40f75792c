"""Resolve the decoding context of log events and validate them.

An event cannot be decoded in isolation. The latest preceding format event in its file determines whether it has a
trailing checksum and how wide table ids are, and a row event also needs the latest preceding table map with its
table id. Both are resolved with window functions over a single shuffle by file, so the input may be unordered or
contain duplicates. Files that are too large for one task are split.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, length, lit

from rowtide.codes import EventType
from rowtide.functions.binary import byte_at
from rowtide.functions.sql import Sql, is_in, ordinals
from rowtide.operators import images, payloads
from rowtide.operators.ordered import SkewStats, OrderedGroups
from rowtide.operators.payloads import IS_ROW_EVENT, EVENT_KIND_EXPR, ROW_VERSION_EXPR
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, FILE
from rowtide.workspace import limit_arrow_batches

# Skewed files are split into buckets of this many bytes. The session config overrides the default.
FILE_BUCKET_BYTES_CONF = "spark.rowtide.fileStretchBytes"
DEFAULT_FILE_BUCKET_BYTES = 2**20

# Use the larger of a file's event count and its offset range in KiB, so files with a few large events are split
# too. Any range beyond 1 MiB per event is assumed to be a gap.
_ESTIMATED_EVENT_COUNT = "greatest(count(*), least(max(start_pos) DIV 1024 - min(start_pos) DIV 1024, 1024 * count(*)))"

QUARANTINE_SCHEMA = f"{EVENT_KEY_SCHEMA}, fault string, event_bytes binary"

# Detects all faults except those that require parsing a row event's images.
_EVENT_FAULT_EXPR = f"""CASE
    WHEN event_type IS NULL THEN 'short_header'
    WHEN NOT is_whole THEN 'size_mismatch'
    WHEN kind = 'other' THEN NULL
    WHEN kind = 'format' THEN if(declared_format IS NULL, 'bad_payload', NULL)
    WHEN format IS NULL THEN 'no_format'
    WHEN kind = 'statement' THEN if({payloads.HAS_STATEMENT_PAYLOAD}, NULL, 'bad_payload')
    WHEN kind = 'table_map' THEN if(table_map IS NULL, 'bad_payload', NULL)
    WHEN table_map IS NULL THEN 'no_table_map'
    WHEN {payloads.has_unsupported_type("table_map.types")} THEN 'unsupported_type' END"""


@dataclass(frozen=True)
class EventLog:
    """Raw events, one per row, with an event key and ``event_bytes``.

    ``files`` holds each log file's key columns and estimated event ``count``; files are decoded independently.
    Events that do not match the ``wanted`` predicate are used only as decoding context for the others.
    """

    events: DataFrame
    files: DataFrame
    census: SkewStats
    wanted: Sql = "true"

    @classmethod
    def of(cls, events: DataFrame, files: DataFrame | None = None) -> Self:
        """Create a log from ``events``. Without ``files``, estimate per-file counts without reading event bytes."""
        files = (
            events.groupBy(*FILE).agg(expr(f"{_ESTIMATED_EVENT_COUNT} AS count"))
            if files is None
            else files
        )
        return cls(events, files, SkewStats.of(files))

    @property
    def file_key(self) -> list[str]:
        """The columns that identify one log file."""
        return [name for name in self.files.columns if name != "count"]

    def with_events(self, events: DataFrame, wanted: Sql = "true") -> Self:
        """Return a copy with new ``events`` for the same files, and ``wanted`` ANDed with the existing predicate."""
        return replace(self, events=events, wanted=f"{self.wanted} AND ({wanted})")

    def in_order(self, *event_types: int) -> OrderedGroups:
        """Return each file's distinct events in order with parsed headers, optionally filtered to ``event_types``."""
        bucket_bytes = int(
            self.events.sparkSession.conf.get(
                FILE_BUCKET_BYTES_CONF, str(DEFAULT_FILE_BUCKET_BYTES)
            )
        )
        events = (
            payloads.filter_by_event_type(self.events, *event_types)
            if event_types
            else self.events
        )
        bucket_exprs = [f"start_pos DIV {bucket_bytes}"]
        file_groups = OrderedGroups.split_if_hot(
            events, self.file_key, ["start_pos"], bucket_exprs, self.census
        )
        return file_groups.transform(payloads.with_header)

    def with_formats(self, *event_types: int) -> OrderedGroups:
        """Extend ``in_order`` to include format events, adding the active ``format``, ``payload`` and ``table_id``."""
        format_expr = """if(declared_format IS NULL, NULL, named_struct(
            'format_pos', start_pos,
            'id_bytes', declared_format.id_bytes,
            'has_checksum', declared_format.checksum_kind = 1))"""
        return (
            self.in_order(*_include_event_type(event_types, EventType.FORMAT))
            .transform(payloads.with_declared_format)
            .scan(before={"format": format_expr})
            .transform(payloads.with_payload)
        )

    def with_table_maps(self, *event_types: int) -> OrderedGroups:
        """Extend ``with_formats`` with table maps, adding ``kind``, ``table_map``, ``db_name`` and ``table_name``."""
        table_map_expr = f"if({IS_ROW_EVENT}, earlier_map, declared_map)"
        return (
            self.with_formats(*_include_event_type(event_types, EventType.TABLE_MAP))
            .transform(payloads.with_declared_map)
            .transform(
                lambda events: events.selectExpr(
                    "*", "coalesce(table_id, -1) AS map_key"
                )
            )
            .scan(before={"earlier_map": "declared_map"}, within=["map_key"])
            .transform(
                lambda events: events.selectExpr(
                    "* EXCEPT (earlier_map, declared_map, map_key)",
                    f"{EVENT_KIND_EXPR} AS kind",
                    f"{table_map_expr} AS table_map",
                    f"{table_map_expr}.db_name AS db_name",
                    f"{table_map_expr}.table_name AS table_name",
                )
            )
        )

    def checked(self, *event_types: int) -> OrderedGroups:
        """Validate the events from ``with_table_maps``, adding ``row_data``, ``change_count`` and ``fault``.

        The fault is the first match among ``short_header``, ``size_mismatch``, ``no_format``,
        ``no_table_map``, ``unsupported_type`` and ``bad_payload``. An event without a fault is *valid*.
        """
        return self.with_table_maps(*event_types).transform(
            lambda events: _with_fault(_with_change_count(events.where(self.wanted)))
        )

    def decoded(self) -> DataFrame:
        """Return each distinct event with its decoded fields, such as ``statement`` or ``changes``, or its ``fault``."""
        events = payloads.with_statement(self.with_table_maps().rows.where(self.wanted))
        return _with_fault(_with_changes(events)).select(
            *self.events.columns,
            *(
                "event_time",
                "event_type",
                "kind",
                "server_id",
                "table_id",
                "db_name",
                "table_name",
            ),
            *(
                "declared_format",
                "statement",
                "table_map",
                "changes",
                "change_count",
                "fault",
            ),
        )

    def changes_and_faults(self, keep_empty: bool = False) -> DataFrame:
        """Return the events to store or send: those with ``changes``, and those with a ``fault`` plus their raw bytes.

        Most events have neither and are filtered out as early as possible; ``keep_empty`` retains row events
        without changes. ``file_id`` is null unless the events were read from file copies.
        """
        log = self.with_events(payloads.drop_opaque_events(self.events))
        events = log.with_table_maps().rows.where(
            f"{self.wanted} AND ({IS_ROW_EVENT} OR {_EVENT_FAULT_EXPR} IS NOT NULL)"
        )
        file_id = expr("file_id" if "file_id" in self.file_key else "bigint(NULL)")
        return (
            _with_fault(_with_changes(events))
            .where(f"{keep_empty} OR change_count IS NULL OR change_count > 0")
            .withColumns(
                {
                    "event_bytes": expr("if(fault IS NULL, NULL, event_bytes)"),
                    "file_id": file_id,
                }
            )
        )

    def row_events(
        self, *event_types: int, narrow: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return valid row events with their ``changes``, optionally filtered to ``event_types``.

        ``narrow`` can prefilter events by key or table before their images are decoded, the most expensive step.
        """
        events = self._mapped_row_events(event_types or EventType.ROWS)
        return _with_changes(events if narrow is None else narrow(events)).where(
            "changes IS NOT NULL"
        )

    def counted_row_events(self) -> DataFrame:
        """Return valid row events with a ``change_count``, which may be 0, instead of decoded changes."""
        return _with_change_count(self._mapped_row_events(EventType.ROWS)).where(
            "change_count IS NOT NULL"
        )

    def statements(self) -> DataFrame:
        """Return valid statement events with their thread, run time, error code, status, database and SQL text."""
        events = payloads.with_statement(self.with_formats(EventType.STATEMENT).rows)
        return events.where("statement IS NOT NULL").select(
            *EVENT_KEY, "event_time", "statement.*"
        )

    def table_maps(self) -> OrderedGroups:
        """Return valid table maps with their ``table_id``, names, ``types``, ``metadata`` and ``nullable``."""
        return self.with_formats(EventType.TABLE_MAP).transform(
            lambda events: payloads.with_declared_map(events)
            .where("declared_map IS NOT NULL")
            .selectExpr("*", "declared_map.*")
        )

    def _mapped_row_events(self, event_types: tuple[int, ...]) -> DataFrame:
        return self.with_table_maps(*event_types).rows.where(
            f"{IS_ROW_EVENT} AND {self.wanted}"
        )


def with_received_at(events: DataFrame) -> DataFrame:
    """Add a null ``received_at`` column if it is missing, as it is for events read from raw files."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return (
        events
        if "received_at" in events.columns
        else events.withColumn("received_at", null_timestamp)
    )


def summarize_events(decoded_events: DataFrame) -> DataFrame:
    """Return one row per valid event with its kind, detail (server version, SQL text or table) and change count."""
    detail_expr = "coalesce(declared_format.server_version, statement.sql_text, concat(db_name, '.', table_name))"
    return decoded_events.selectExpr(
        *EVENT_KEY, "event_type", "kind", f"{detail_expr} AS detail", "change_count"
    )


def headers(events: DataFrame) -> DataFrame:
    """Return the header fields of every distinct event that has a complete header."""
    fields = (
        "event_time",
        "event_type",
        "server_id",
        "event_size",
        "end_pos",
        "flags",
        "is_whole",
    )
    return (
        payloads.with_header(events)
        .where("event_type IS NOT NULL")
        .select(*EVENT_KEY, *fields)
        .distinct()
    )


def compute_event_digests(events: DataFrame) -> DataFrame:
    """Return each event's time, type, size and MD5 digest, for comparing two captures of the same log."""
    return payloads.with_header(events).selectExpr(
        *EVENT_KEY,
        "event_time",
        "event_type",
        "event_size",
        "md5(event_bytes) AS digest",
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Add header fields and keep the events whose size matches their header. Does not deduplicate."""
    return payloads.with_header(events).where("is_whole")


def aggregate_by_event_type(events: DataFrame) -> DataFrame:
    """Count distinct events and their bytes per source and event type. Events without a header have type -1."""
    event_sizes = payloads.with_header(events).select(
        *EVENT_KEY, "event_type", length("event_bytes").alias("size")
    )
    return (
        event_sizes.distinct()
        .groupBy("source_id", "event_type")
        .agg(
            count("*").alias("event_count"),
            expr("coalesce(sum(size), 0L) AS byte_count"),
        )
        .selectExpr(
            "source_id",
            "coalesce(event_type, -1) AS event_type",
            f"{EVENT_KIND_EXPR} AS kind",
            f"{ROW_VERSION_EXPR} AS row_version",
            "event_count",
            "byte_count",
        )
    )


def extract_formats(events: DataFrame) -> DataFrame:
    """Extract the fields of every distinct valid format event, with comma-separated per-type header lengths."""
    format_events = (
        payloads.filter_by_event_type(events, EventType.FORMAT)
        .select(*EVENT_KEY, "event_bytes")
        .distinct()
    )
    lengths_expr = f"transform({ordinals('length(type_lengths)')}, place -> {byte_at('type_lengths', 'place')})"
    return (
        payloads.with_declared_format(payloads.with_header(format_events))
        .where("declared_format IS NOT NULL")
        .select(*EVENT_KEY, "declared_format.*")
        .withColumn("type_lengths", expr(f"array_join({lengths_expr}, ',')"))
        .drop("id_bytes")
    )


def resolve_formats(events: DataFrame) -> DataFrame:
    """Return each complete table map and row event with its active format, or nulls if there is none."""
    event_types = (EventType.TABLE_MAP, *EventType.ROWS)
    log = EventLog.of(payloads.truncate_after_table_id(events, *event_types))
    resolved = log.with_formats(*event_types).rows.where(
        f"is_whole AND {is_in('event_type', event_types)}"
    )
    return resolved.select(*EVENT_KEY, "event_type", "format.*", "table_id")


def resolve_table_maps(events: DataFrame) -> DataFrame:
    """Return each complete row event that has a format, with its active table map or nulls if there is none."""
    log = EventLog.of(payloads.truncate_after_table_id(events, *EventType.ROWS))
    resolved = log.with_table_maps(*EventType.ROWS).rows.where(
        f"{IS_ROW_EVENT} AND is_whole AND format IS NOT NULL"
    )
    column_count = length("table_map.types").alias("column_count")
    return resolved.select(
        *EVENT_KEY,
        "table_id",
        "table_map.map_pos",
        "db_name",
        "table_name",
        column_count,
    )


def _include_event_type(
    event_types: tuple[int, ...], required_type: int
) -> tuple[int, ...]:
    """Add ``required_type`` to an event type filter. An empty filter matches all types and stays empty."""
    return (*event_types, required_type) if event_types else ()


def _with_change_count(events: DataFrame) -> DataFrame:
    limit_arrow_batches(events.sparkSession)
    return payloads.with_row_data(events).select(
        "*", images.change_count().alias("change_count")
    )


def _with_changes(events: DataFrame) -> DataFrame:
    limit_arrow_batches(events.sparkSession)
    decoded_events = payloads.with_row_data(events).select(
        "*", images.changes().alias("changes")
    )
    return decoded_events.selectExpr("*", "array_size(changes) AS change_count")


def _with_fault(events: DataFrame) -> DataFrame:
    image_fault_expr = (
        f"if({IS_ROW_EVENT} AND change_count IS NULL, 'bad_payload', NULL)"
    )
    return events.selectExpr(
        "*", f"coalesce({_EVENT_FAULT_EXPR}, {image_fault_expr}) AS fault"
    )
