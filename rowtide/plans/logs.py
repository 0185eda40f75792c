"""Queries that inspect binlog events and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.jobs.event_tables import isolate_faults
from rowtide.operators import audits, events, layouts, offsets, profiles
from rowtide.operators import transactions as transaction_ops
from rowtide.operators.events import EventLog
from rowtide.schemas import EVENT_KEY
from rowtide.sources import log_files
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder


def event_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's header into columns."""
    return events.headers(_read_events(spark, data_dir))


def event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's log by event type."""
    return events.aggregate_by_event_type(_read_events(spark, data_dir))


def log_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions, header lengths and checksum setting of each log."""
    return events.extract_formats(_read_events(spark, data_dir))


def statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged SQL statements."""
    return EventLog.of(_read_events(spark, data_dir)).statements()


def ddl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DDL statements, which receivers of row changes never see."""
    return audits.find_ddl_statements(EventLog.of(_read_events(spark, data_dir)))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every table schema in the logs."""
    return layouts.catalog(EventLog.of(_read_events(spark, data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect table schema changes, which silently break rules that reference columns by ordinal."""
    return layouts.detect_schema_drift(EventLog.of(_read_events(spark, data_dir)))


def format_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the log format used to decode each table map and row event."""
    return events.resolve_formats(_read_events(spark, data_dir))


def schema_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the table map in effect for each row event."""
    return events.resolve_table_maps(_read_events(spark, data_dir))


def error_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that cannot be decoded and read them back with their failure reasons."""
    quarantine = isolate_faults(
        _read_events(spark, data_dir), new_folder(spark, "events")
    ).quarantine
    return quarantine.selectExpr(
        *EVENT_KEY, "fault", "event_type", "bigint(length(event_bytes)) AS byte_count"
    )


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checksum failures per log file."""
    return audits.checksums(_read_events(spark, data_dir))


def log_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived file as complete, truncated or not a binlog, and flag the latest copies."""
    files = read_table(spark, data_dir, "binlog_files")
    superseded = log_files.find_superseded_copies(files).select(
        "file_id", lit(False).alias("is_latest")
    )
    return (
        log_files.validate_files(files)
        .join(superseded, "file_id", "left")
        .fillna(True, ["is_latest"])
    )


def log_tail_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail position of each source's log, where a new forwarder starts."""
    return offsets.get_tail_positions(read_table(spark, data_dir, "log_listings"))


def log_seek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bodies in the log range of each replay request."""
    return offsets.replay_ranges(
        _read_events(spark, data_dir), read_table(spark, data_dir, "replay_requests")
    )


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the byte ranges and files missing from the captured logs."""
    return offsets.find_log_gaps(_read_events(spark, data_dir))


def capture_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the capture backlog against the log sizes reported by the sources."""
    return offsets.backlog(
        read_table(spark, data_dir, "log_listings"), _read_events(spark, data_dir)
    )


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p95 and p99 capture lag for each source."""
    return audits.compute_capture_lags(
        _read_events(spark, data_dir), {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    )


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's outcome, length and size."""
    return transaction_ops.summarize_transactions(
        EventLog.of(_read_events(spark, data_dir))
    ).drop("tables")


def table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that must be forwarded together to keep a receiver consistent."""
    return transaction_ops.find_table_groups(EventLog.of(_read_events(spark, data_dir)))


def write_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate write activity by table and day."""
    return profiles.aggregate_write_activity(EventLog.of(_read_events(spark, data_dir)))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binlog_events")
