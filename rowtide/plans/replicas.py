"""Queries that replay parsed changes to reconstruct row state and history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.replicas import Replica, TypedReplica, write_history
from rowtide.operators import dump_audit, history, profiles, replay
from rowtide.operators.changes import filter_by_table
from rowtide.operators.typed import TypedColumn
from rowtide.schemas import CHANGE_KEY
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder

ACCOUNT_COLUMNS = (
    TypedColumn("account_id", "bigint"),
    TypedColumn("email", "string"),
    TypedColumn("nickname", "string"),
    TypedColumn("tier", "int"),
    TypedColumn("balance", "decimal(12,2)"),
    TypedColumn("birth_date", "date"),
    TypedColumn("updated_at", "timestamp_ntz"),
    TypedColumn("locale", "string"),
)
RESTORE_POINT = datetime(2025, 3, 10)
DAY_TO_UNDO = date(2025, 3, 12)


def replica_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes into a replica in two consecutive batches and return the current rows."""
    replica = Replica(spark, new_folder(spark, "replica"))
    for batch in replay.split_at_timestamp(
        _read_changes(spark, data_dir), RESTORE_POINT
    ):
        replica.merge(batch)
    return replica.rows()


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a typed replica of shop.accounts from its dump, then merge the logged changes."""
    replica = TypedReplica(
        spark, new_folder(spark, "accounts"), "shop", "accounts", ACCOUNT_COLUMNS
    )
    replica.start_from(read_table(spark, data_dir, "account_dump"))
    replica.merge(_read_changes(spark, data_dir))
    return replica.rows()


def replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column differences between shop.accounts rebuilt from the log and the source dumps."""
    changes = filter_by_table(_read_changes(spark, data_dir), "shop", "accounts")
    audit_results = dump_audit.audit_against_dump(
        changes, read_table(spark, data_dir, "account_dump"), ACCOUNT_COLUMNS
    )
    return audit_results.withColumnRenamed("row_id", "account_id")


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all logged rows as of the restore point."""
    return replay.get_snapshot_as_of(_read_changes(spark, data_dir), RESTORE_POINT)


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each row with its validity interval (SCD Type 2)."""
    return write_history(_read_changes(spark, data_dir), new_folder(spark, "history"))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changes to at most one per row per day, for receivers that load daily."""
    return replay.compute_net_changes(_read_changes(spark, data_dir))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the columns changed by each update."""
    return history.find_changed_columns(
        _read_changes(spark, data_dir), read_table(spark, data_dir, "column_catalog")
    )


def undo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the steps to roll back one day of writes to the shop database."""
    return history.build_undo_steps(_read_changes(spark, data_dir), "shop", DAY_TO_UNDO)


def image_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose row images indicate that an earlier event is missing."""
    return history.find_discontinuities(_read_changes(spark, data_dir))


def purchases_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new purchase with its account's email and tier as of the insert."""
    tables = {"child": ("shop", "purchases"), "parent": ("shop", "accounts")}
    purchases = history.join_inserts_to_parent_asof(
        _read_changes(spark, data_dir), **tables, key_ordinal=1, ordinals=[1, 3]
    )
    return purchases.selectExpr(
        *(
            *CHANGE_KEY,
            "row_id AS purchase_id",
            "parent_id AS account_id",
            "parent_found AS account_found",
        ),
        *("parent_cells[0].s AS email", "parent_cells[1].i AS tier"),
    )


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary key change with the row's original and final IDs."""
    return history.build_key_lineage(_read_changes(spark, data_dir))


def hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently changed rows in each table."""
    return profiles.find_hot_rows(_read_changes(spark, data_dir))


def distinct_rows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rows changed in each table, per day and overall, to size replicas and merges."""
    return profiles.estimate_distinct_rows(_read_changes(spark, data_dir))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_changes")
