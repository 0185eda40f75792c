"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide import workspace
from rowtide.sinks.tables import MergedTable, StoredTable
from tests.compare import assert_same_rows


def test_read_returns_latest_snapshot_and_later_increments(spark, folder):
    table = StoredTable(spark, folder, "id bigint")
    assert not table.exists() and table.read().count() == 0
    table.append(spark.range(1))
    before_replace_df = table.read()
    table.replace(spark.range(1, 3))
    table.append(spark.range(3, 4))
    assert_same_rows(table.read(), [(1,), (2,), (3,)])
    assert_same_rows(before_replace_df, [(0,)])
    assert [Path(path).name for path in table.superseded()] == [
        "commit=0000000001-increment-"
    ]


def test_labelled_append_is_atomic_and_idempotent(spark, folder):
    table = StoredTable(spark, folder, "id bigint")
    with pytest.raises(PySparkException, match="lost"):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            "batch-1",
        )
    assert not table.holds("batch-1")
    for _ in range(2):
        table.append(spark.range(2), "batch-1")
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.read(without="batch-1").count() == 0


def test_compaction_avoids_directory_listing_and_retains_labels(
    spark, folder, monkeypatch
):
    table = StoredTable(spark, folder, "id bigint", cluster_by=["id"])
    table.COMPACTED_AT_ONCE = 3
    table.append(spark.range(0, 1, 1, 1), "batch-0")
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "_listed")
        for batch_id in [*range(1, 11), 0, 4]:
            table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert_same_rows(
        table.read(["batch-4", "batch-10"]), [(row_id,) for row_id in (*range(9), 10)]
    )
    Path(folder, "manifest").write_text("commit=00")
    assert_same_rows(table.read(), [(row_id,) for row_id in range(11)])
    assert len(table.superseded()) == 12


def test_append_rejects_path_traversal_in_label(spark, folder):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, folder).append(spark.range(1), "../elsewhere")


def test_empty_partitioned_table_preserves_schema_across_runs(spark, folder):
    StoredTable(spark, folder, partition_by=["odd"]).append(
        spark.range(0).selectExpr("id", "id % 2 = 1 AS odd")
    )
    assert StoredTable(spark, folder).read().dtypes == [
        ("id", "bigint"),
        ("odd", "boolean"),
    ]


def test_large_merged_table_defers_rewrite_until_increment_limit_is_exceeded(
    spark, folder
):
    table = MergedTable(
        spark,
        folder,
        "id long, n long",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    table.ALWAYS_REWRITE_BYTES, table.MAX_INCREMENTS = 0, 2
    table.merge(spark.range(5000).selectExpr("id", "0L AS n"))
    for merge_count, superseded_count in enumerate([0, 0, 3], start=1):
        table.merge(spark.range(1).selectExpr("id", "1L AS n"))
        assert len(table.superseded()) == superseded_count
        assert_same_rows(table.merged().where("id < 2"), [(0, merge_count), (1, 0)])


def test_scratch_scope_removes_only_tables_created_within_it(spark):
    def create_scratch_table():
        table_dirs.append(
            Path(
                urlsplit(workspace.materialize(spark.range(3)).inputFiles()[0]).path
            ).parent
        )

    table_dirs = []
    scratch_root = Path(urlsplit(workspace.new_folder(spark, "probe")).path).parent
    create_scratch_table()
    with workspace.scratch_scope():
        workspace.run_concurrently(spark, [create_scratch_table, create_scratch_table])
        assert all(
            table_dir.exists() and table_dir.parent == scratch_root
            for table_dir in table_dirs
        )
    create_scratch_table()
    assert [table_dir.exists() for table_dir in table_dirs] == [
        True,
        False,
        False,
        True,
    ]


def test_new_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_folder(cluster_session, "probe")
