"""Tests for the event, change table and replica jobs, including their auxiliary tables and rerun behavior."""

import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name

from rowtide.jobs.change_tables import ArchiveMirror, ChangeTable
from rowtide.jobs.event_tables import isolate_faults, scan_log_folder
from rowtide.jobs.replicas import Replica, TypedReplica
from rowtide.jobs.typed_tables import TypedExport, load_typed_table
from rowtide.operators.events import compute_event_digests
from rowtide.operators.typed import TypedColumn, parse_column_declaration
from rowtide.sinks.tables import MergedTable
from rowtide.sources.tables import read_table
from tests import model, writer
from tests.compare import assert_same_rows, collect_rows
from tests.model import capture
from tests.samples import (
    PEOPLE_TABLE,
    build_change,
    changes_of,
    create_events_df,
    create_archive_df,
    create_df,
    build_people_log,
    encode_person_row,
)
from tests.writer import ABSENT, Table


def test_scan_log_folder_returns_events_and_file_verdicts(
    spark, awkward_dir, tmp_path, folder
):
    for file in capture.load(awkward_dir).table("binlog_files"):
        path = (
            tmp_path
            / "old logs"
            / str(file.source_id)
            / f"{file.file_id}@{file.log_file}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.file_bytes or b"")
    (path.parent / "1@emptied 1.000001").write_bytes(build_people_log("ann").content())
    (path.parent / "2@emptied 1.000001").touch()

    result = scan_log_folder(spark, str(tmp_path / "old logs"), folder)
    assert_same_rows(
        compute_event_digests(result.events),
        model.compute_expected_rows("log_scan", awkward_dir),
    )
    verdicts = [
        verdict
        for *verdict, is_latest in model.compute_expected_rows(
            "log_file_check", awkward_dir
        )
        if is_latest
    ]
    assert_same_rows(
        result.files,
        [*verdicts, (2, file.source_id, "emptied 1.000001", "no_magic", 0, 0, 0)],
    )


def test_isolate_faults_splits_valid_and_quarantined_events_and_preserves_bytes(
    spark, awkward_dir, folder
):
    result = isolate_faults(read_table(spark, awkward_dir, "binlog_events"), folder)
    events = capture.load(awkward_dir).events
    for df, is_faulty in [(result.sound, False), (result.quarantine, True)]:
        expected = [
            (*event.address, event.event_bytes)
            for event in events
            if bool(event.fault) == is_faulty
        ]
        assert_same_rows(
            df.select("source_id", "log_file", "start_pos", "event_bytes"), expected
        )


def test_change_table_load_is_idempotent_and_partitioned_by_table(spark, folder):
    log = build_people_log("ann")
    capitalized_table = PEOPLE_TABLE._replace(database="App")
    log.table_map(capitalized_table)
    log.rows(capitalized_table, "delete", [encode_person_row(9, "zoe")])
    faulty_pos = log.event(30, b"")
    table = ChangeTable(spark, folder)
    for _ in range(2):
        table.load(create_events_df(spark, log))
    assert (
        table.changes().select(input_file_name()).distinct().count()
        == table.changes().count()
        == 2
    )
    assert_same_rows(
        table.changes_of("App", "people").select("op", "old_cells"),
        [("delete", '["9","zoe"]')],
    )
    assert_same_rows(
        table.quarantine(),
        [(1, log.name, faulty_pos, None, "no_table_map", log.events[faulty_pos])],
    )


def test_archive_mirror_keeps_latest_file_versions_after_interrupted_run(spark, folder):
    original_log = build_people_log("ann")
    other_log = build_people_log("zoe", name="bin.000002")
    updated_log = build_people_log("amy", "bo")
    archive = {
        5: (original_log, original_log.content()),
        6: (other_log, other_log.content()),
    }
    mirror = ArchiveMirror(spark, folder)
    assert mirror.update(create_archive_df(spark, archive)) == 2

    archive |= {7: (updated_log, updated_log.content()), 8: (other_log, None)}
    with mock.patch.object(
        mirror.files, "append", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        mirror.update(create_archive_df(spark, archive))
    assert_same_rows(mirror.changes().select("file_id"), [(5,), (6,)])

    assert mirror.update(create_archive_df(spark, archive)) == 2
    assert (
        mirror.update(
            create_archive_df(spark, {1: (original_log, original_log.content())})
        )
        == 0
    )
    assert len(mirror.compact()) == 3
    assert_same_rows(
        mirror.changes().select("file_id", "new_cells"),
        [(7, '["1","amy"]'), (7, '["2","bo"]')],
    )
    assert_same_rows(
        mirror.files.read().where("verdict != 'ok'").select("file_id"), [(8,)]
    )


def test_typed_table_quarantines_events_with_mismatched_schema(spark, folder):
    log = build_people_log("ann")
    narrow_table = PEOPLE_TABLE._replace(columns=[(3,), (15, 128, 0)])
    log.table_map(narrow_table)
    mismatch_pos = log.rows(
        narrow_table, "insert", [[writer.encode_integer(2), None]] * 2
    )
    columns = [TypedColumn("id", "bigint", (8,)), TypedColumn("full name", "string")]
    result = load_typed_table(
        create_events_df(spark, log), "app", "people", columns, folder
    )
    assert_same_rows(
        result.changes.select("id", "full name", "absent_count"), [(1, "ann", 0)]
    )
    assert_same_rows(
        result.quarantine,
        [(1, log.name, mismatch_pos, "layout_mismatch", log.events[mismatch_pos])],
    )


@pytest.mark.parametrize(
    ("declaration", "spark_type"),
    [
        *[
            ("int(11)", "int"),
            ("tinyint(3) unsigned", "smallint"),
            ("mediumint unsigned", "int"),
        ],
        *[
            ("BIGINT UNSIGNED", "decimal(20,0)"),
            ("double unsigned", "double"),
            ("decimal(12, 2)", "decimal(12,2)"),
        ],
        *[
            ("decimal", "decimal(10,0)"),
            ("decimal(39,0)", "string"),
            ("time(4)", "interval day to second"),
        ],
        *[
            ("mediumtext", "string"),
            ("longblob", "binary"),
            ("enum('unsigned',')')", "string"),
        ],
    ],
)
def test_column_declaration_maps_to_spark_type(declaration, spark_type):
    assert parse_column_declaration("c", declaration).spark_type == spark_type


def test_export_writes_typed_values_and_is_idempotent(spark, folder):
    old_table = Table(
        "app",
        "mixed",
        [(1,), (3,), (246, 4, 1), (10,), (17, 3), (19, 0), (4, 4), (16, 3, 0)],
    )
    new_table = old_table._replace(
        columns=[(8,), (15, 9, 0), *old_table.columns[2:], (18, 0)]
    )
    common_cells = [
        writer.encode_decimal("-1.5", 4, 1),
        writer.date(1500, 1, 2),
        writer.encode_timestamp(1, 5000, 3),
    ]
    common_cells += [writer.time(-1, 30, 0, 0), struct.pack("<f", 1.5), b"\5"]
    log = build_people_log()
    log.table_map(old_table)
    log.rows(old_table, "insert", [[b"\1", writer.encode_integer(7), *common_cells]])
    log.table_map(new_table)
    log.rows(
        new_table,
        "insert",
        [[bytes(8), None, *common_cells, writer.encode_datetime(2025, 3, 9, 2)]],
    )
    log.event(30, b"")
    for _ in range(2):
        TypedExport(spark, folder).export(create_events_df(spark, log))

    export = TypedExport(spark, folder)
    [(table_key, exported_df)] = export.tables().items()
    timestamp = datetime(1970, 1, 1, 0, 0, 1, 5000, UTC)
    common_values = (
        Decimal("-1.5"),
        date(1500, 1, 2),
        timestamp,
        timedelta(hours=-30),
        1.5,
        b"\5",
    )
    assert table_key == ("app", "mixed") and export.quarantine.read().count() == 1
    expected = [
        (1, "7", *common_values, None),
        (0, None, *common_values, datetime(2025, 3, 9, 2)),
    ]
    assert_same_rows(exported_df.select(exported_df.columns[5:]), expected)


def test_replica_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(MergedTable, "ALWAYS_REWRITE_BYTES", 0)
    changes_df = read_table(spark, awkward_dir, "row_changes")
    replica = Replica(spark, folder)
    for bucket in (2, 0, 2, 1, 0):
        replica.merge(changes_df.where(f"pmod(hash(start_pos, row_idx), 3) = {bucket}"))
    assert_same_rows(
        replica.rows(), model.compute_expected_rows("replica_upsert", awkward_dir)
    )


def test_typed_replica_skips_already_applied_changes(spark, folder):
    columns = [
        TypedColumn("id", "bigint"),
        TypedColumn("name", "string"),
        TypedColumn("age", "int"),
    ]
    dump_rows = [
        (1, "bin.000001", 20, str(row_id), "dumped", "40") for row_id in (1, 2, 3)
    ]
    changes_df = changes_of(
        spark,
        build_change(10, [1, ABSENT, ABSENT], [ABSENT, "too early", ABSENT]),
        build_change(15, old=[2, ABSENT, ABSENT]),
        build_change(20, [1, ABSENT, ABSENT], [ABSENT, ABSENT, 41]),
        build_change(30, [3, ABSENT, ABSENT], [4, "moved", ABSENT]),
    )
    replica = TypedReplica(spark, folder, "app", "people", columns)
    schema = "source_id bigint, log_file string, log_pos bigint, id string, name string, age string"
    replica.start_from(create_df(spark, dump_rows, schema))
    for _ in range(2):
        replica.merge(changes_df)
        rows = sorted(collect_rows(replica.rows().drop("source_id")))
        assert rows == [
            (1, "dumped", 41, "log"),
            (2, "dumped", 40, "dump"),
            (4, "moved", None, "log"),
        ]
