"""Queries that decode row events into changes, cells and typed tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowtide.codes import ColumnType as Type
from rowtide.codes import EventType
from rowtide.functions import times
from rowtide.functions.records import image_text
from rowtide.jobs.change_tables import ArchiveMirror, ChangeTable
from rowtide.jobs.typed_tables import TypedExport, load_typed_table
from rowtide.operators import changes, history, typed
from rowtide.operators.events import EventLog
from rowtide.operators.payloads import ROW_VERSION_EXPR
from rowtide.operators.typed import TypedColumn
from rowtide.schemas import EVENT_KEY, CHANGE_KEY, TABLE_KEY
from rowtide.sources import log_files
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder

PURCHASE_COLUMNS = (
    TypedColumn("purchase_id", "bigint", (Type.BIGINT,)),
    TypedColumn("account_id", "bigint", (Type.BIGINT,)),
    TypedColumn("stage", "string", (Type.VARCHAR,)),
    TypedColumn("quantity", "int", (Type.SMALLINT, Type.INT)),
    TypedColumn("total", "decimal(10,2)", (Type.DECIMAL,)),
    TypedColumn("paid", "decimal(10,2)", (Type.DECIMAL,)),
    TypedColumn("weight", "double", (Type.DOUBLE,)),
    TypedColumn("coupon", "string", (Type.VARCHAR,)),
    TypedColumn("placed_at", "timestamp_ntz", (Type.DATETIME,)),
    TypedColumn("shipped_at", "timestamp_ntz", (Type.TIMESTAMP,)),
    TypedColumn("note", "string", (Type.BLOB,)),
)
FIRST_ARCHIVE_RUN = datetime(2025, 2, 24)


def row_events_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that contain row changes, with their table, operation and change count."""
    events = (
        _read_capture_log(spark, data_dir)
        .counted_row_events()
        .where("change_count > 0")
    )
    return events.selectExpr(
        *(*EVENT_KEY, "kind AS op", f"{ROW_VERSION_EXPR} AS row_version", *TABLE_KEY),
        *("row_data.row_flags", "hex(row_data.extra) AS extra_hex", "change_count"),
    )


def row_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inserted row in the archived logs."""
    inserts = changes.explode_changes(
        _read_archive_log(spark, data_dir).row_events(*EventType.INSERTS), "event_time"
    )
    return inserts.selectExpr(
        *CHANGE_KEY, "event_time", *TABLE_KEY, f"{image_text('new_image')} AS new_cells"
    )


def row_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every captured update with its before and after images and the number of columns logged in each."""
    updates = changes.explode_changes(
        _read_capture_log(spark, data_dir).row_events(*EventType.UPDATES)
    )
    present_counts = {
        f"{side}_present": expr(f"size(array_remove({side}_image.present, false))")
        for side in ("old", "new")
    }
    json_updates = changes.with_json_images(updates.withColumns(present_counts))
    return json_updates.select(
        *CHANGE_KEY, *TABLE_KEY, "old_cells", "new_cells", *present_counts
    )


def row_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last image of every deleted row, preferring the archive and falling back to the capture."""
    return history.get_deleted_rows(
        _read_archive_log(spark, data_dir), _read_capture_log(spark, data_dir)
    )


def typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every captured row image at full precision."""
    cells = changes.explode_all_cells(
        changes.explode_changes(_read_capture_log(spark, data_dir).row_events())
    )
    return cells.selectExpr(
        "* EXCEPT (cell)", "cell.* EXCEPT (b)", "hex(cell.b) AS b_hex"
    )


def change_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured changes into a change table and read them back."""
    table = ChangeTable(spark, new_folder(spark, "changes"))
    table.load(read_table(spark, data_dir, "binlog_events"))
    return table.changes().drop("map_pos", "file_id")


def change_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's changes incrementally in three runs: the first week, the remainder and a no-op rerun."""
    archive = read_table(spark, data_dir, "binlog_files")
    mirror = ArchiveMirror(spark, new_folder(spark, "changes"))
    for landed_files in (
        archive.where(f"landed_at < {times.literal(FIRST_ARCHIVE_RUN)}"),
        archive,
        archive,
    ):
        mirror.update(landed_files)
    return mirror.changes().drop("server_id", "map_pos")


def typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop.purchases changes with typed columns, handling the type widening of ``quantity``."""
    events = read_table(spark, data_dir, "binlog_events")
    return load_typed_table(
        events, "shop", "purchases", PURCHASE_COLUMNS, new_folder(spark, "purchases")
    ).changes


def typed_table_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing.ledger changes using the column names, unsigned types and labels declared in the catalog."""
    ledger = ("billing", "ledger")
    columns = typed.get_declared_columns(
        read_table(spark, data_dir, "column_catalog"), *ledger
    )
    events = _read_capture_log(spark, data_dir).row_events(
        narrow=lambda df: changes.filter_by_table(df, *ledger)
    )
    return typed.with_typed_columns(
        changes.explode_current_images(events), columns
    ).drop(*TABLE_KEY, "absent_count")


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each logged table as a typed table and return the stored columns with their types and counts."""
    export = TypedExport(spark, new_folder(spark, "export"))
    export.export(read_table(spark, data_dir, "binlog_events"))
    return export.column_counts()


def _read_capture_log(spark: SparkSession, data_dir: str) -> EventLog:
    return EventLog.of(read_table(spark, data_dir, "binlog_events"))


def _read_archive_log(spark: SparkSession, data_dir: str) -> EventLog:
    return log_files.build_event_log(
        log_files.get_latest_copies(read_table(spark, data_dir, "binlog_files"))
    )
