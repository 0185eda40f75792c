"""Tests for streaming jobs across micro-batch boundaries, failures and restarts. Each run starts a new query."""

import itertools
import json
import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.jobs.change_tables import ChangeTable
from rowtide.jobs.configs import ConfigHistory
from rowtide.jobs.forwarder import STARTS_SCHEMA, Forwarder
from rowtide.jobs.replicas import Replica
from rowtide.operators.events import summarize_events
from rowtide.operators.rule_sets import FixedRules
from rowtide.sinks.tables import StoredTable
from rowtide.sources.log_files import stream_log_files
from rowtide.sources.tables import SCHEMAS, stream_table
from rowtide.streaming import followers
from rowtide.streaming.decoding import decode_stream, on_events
from rowtide.streaming.monitors import ChangeRates, ReadPositions
from rowtide.streaming.recovery import (
    QuarantineRecovery,
    find_stale_map_events,
    recover_changes,
    recover_requests,
)
from tests import model
from tests.compare import assert_same_rows, collect_rows
from tests.model import capture
from tests.samples import (
    NOON,
    PEOPLE_TABLE,
    create_arrow_table,
    build_change,
    create_events_df,
    create_archive_df,
    create_df,
    build_people_log,
    encode_person_row,
)
from tests.transports import RecordingTransport
from tests.writer import ABSENT


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes rows to a landing directory and returns a new stream over that directory."""
    landing_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    landing_dir.mkdir()

    def write_and_stream(rows, table="binlog_events", age_days=0):
        if rows:
            pq.write_table(
                create_arrow_table(rows, SCHEMAS[table]),
                path := landing_dir / f"{next(file_counter)}.parquet",
            )
            os.utime(path, (time.time() - age_days * 86400,) * 2)
        return stream_table(spark, str(landing_dir), table)

    return write_and_stream


def run(start_query, *args, **kwargs):
    query = start_query(*args, **kwargs, availableNow=True)
    query.awaitTermination()
    return query


def test_output_is_unaffected_by_batch_boundaries_duplicates_and_restarts(
    spark, awkward_dir, land, folder
):
    rows = [
        (*event.address, None, event.event_bytes)
        for event in capture.load(awkward_dir).events
    ]
    for start_pos, end_pos in itertools.pairwise([0, 4000, 9000, 2**32]):
        batch = [
            row
            for row in rows
            if start_pos <= row[2] < end_pos or (row[2] < start_pos and row[2] % 3 == 0)
        ]
        run(followers.follow_events, land(batch), ChangeTable(spark, folder))
    table = ChangeTable(spark, folder)
    expected_changes = model.compute_expected_rows("stream_schema_state", awkward_dir)
    assert_same_rows(table.changes().drop("server_id", "file_id"), expected_changes)
    expected_faults = [
        row[:4] for row in model.compute_expected_rows("error_isolation", awkward_dir)
    ]
    assert_same_rows(table.quarantine().drop("file_id", "event_bytes"), expected_faults)


def test_late_events_in_old_file_use_table_map_active_at_their_position(
    spark, land, folder
):
    log = build_people_log("ann", "bo")
    pets_table = PEOPLE_TABLE._replace(name="pets")
    malformed_pos = log.event(30, b"")
    log.table_map(pets_table)
    log.rows(pets_table, "insert", [encode_person_row(3, "rex")])
    events = log.captured()
    table = ChangeTable(spark, folder)
    run(followers.follow_events, land(events[:3] + events[5:]), table)
    query = run(followers.follow_events, land(events[2:5], age_days=30), table)
    expected = [
        ("people", '["1","ann"]'),
        ("people", '["2","bo"]'),
        ("pets", '["3","rex"]'),
    ]
    assert_same_rows(table.changes().select("table_name", "new_cells"), expected)
    assert_same_rows(table.quarantine().select("start_pos"), [(malformed_pos,)])
    assert query.lastProgress["numInputRows"] == 3


def test_events_with_late_format_are_recovered_once_and_their_table_map_is_reused(
    spark, land, folder
):
    log = build_people_log("ann", "bo")
    table = ChangeTable(spark, folder)
    unrecoverable_pos = log.event(30, b"")
    events = log.captured()
    run(followers.follow_events, land(events[1:3] + events[4:]), table)
    assert recover_changes(table) == 0
    run(followers.follow_events, land(events[:2]), table)
    assert [recover_changes(table), recover_changes(table)] == [2, 0]
    run(followers.follow_events, land(events[3:4]), table)
    assert_same_rows(
        table.changes().select("new_cells"), [('["1","ann"]',), ('["2","bo"]',)]
    )
    assert_same_rows(
        QuarantineRecovery(spark, folder)
        .outstanding(table.quarantine())
        .select("start_pos"),
        [(unrecoverable_pos,)],
    )


def test_events_arriving_before_updated_table_map_are_recovered_or_reported(
    spark, land, folder
):
    log = build_people_log("ann")
    table = ChangeTable(spark, folder)
    single_column_table = PEOPLE_TABLE._replace(columns=PEOPLE_TABLE.columns[:1])
    guests_table = PEOPLE_TABLE._replace(name="guests")
    map_positions, insert_positions = [], []
    for table_schema, image in [
        (single_column_table, encode_person_row(2, "")[:1]),
        (guests_table, encode_person_row(3, "cy")),
        (PEOPLE_TABLE, encode_person_row(4, "di")),
    ]:
        map_positions.append(log.table_map(table_schema))
        insert_positions.append(log.rows(table_schema, "insert", [image]))
    for is_late in (False, True):
        run(
            followers.follow_events,
            land(
                [row for row in log.captured() if (row[2] in map_positions) == is_late]
            ),
            table,
        )
    assert_same_rows(
        table.quarantine().select("start_pos", "fault"),
        [(insert_positions[0], "bad_payload")],
    )
    assert recover_changes(table) == 1
    assert_same_rows(
        table.changes().where(f"start_pos = {insert_positions[0]}").select("new_cells"),
        [('["2"]',)],
    )
    stale_map_events_df = find_stale_map_events(table).selectExpr(
        "start_pos",
        "right_map_pos",
        "read_as.table_name AS stored_in",
        "meant_as.table_name",
    )
    assert_same_rows(
        stale_map_events_df,
        [(insert_positions[1], map_positions[1], "people", "guests")],
    )


def test_table_without_stream_has_no_stale_map_events(spark, folder):
    assert find_stale_map_events(ChangeTable(spark, folder)).collect() == []


def test_recovery_does_not_duplicate_change_quarantined_by_load_and_stored_by_stream(
    spark, land, folder
):
    events = build_people_log("ann").captured()
    table = ChangeTable(spark, folder)
    table.load(create_df(spark, events[2:], SCHEMAS["binlog_events"]))
    run(followers.follow_events, land(events), table)
    recover_changes(table)
    assert_same_rows(table.changes().select("new_cells"), [('["1","ann"]',)])


def test_failed_recovery_completes_on_retry_using_rules_active_at_arrival_time(
    spark, land, tmp_path, folder
):
    def build_column_filter_config(ordinal):
        return json.dumps({"filter": {"filters": [{"columns": [ordinal]}]}})

    def forward_and_fail(log, label):
        forwarder.forward(log, label)
        raise RuntimeError("stopped")

    events = [(*row[:3], NOON, row[4]) for row in build_people_log("ann").captured()]
    versions_dir = str(tmp_path / "edits")
    versions = [
        (7, 1, NOON, build_column_filter_config(1)),
        (8, 1, NOON + timedelta(hours=1), build_column_filter_config(0)),
    ]
    create_df(spark, versions, SCHEMAS["config_versions"]).write.parquet(versions_dir)
    history = ConfigHistory(
        create_df(
            spark, [(1, 1, build_column_filter_config(0))], SCHEMAS["forward_configs"]
        ),
        versions_dir,
        folder,
    )
    forwarder = Forwarder(
        spark,
        history.rules(),
        transport := RecordingTransport(tmp_path / "journal"),
        folder,
    )
    for batch in (events[::2], events[1:2]):
        run(followers.forward_stream, land(batch), forwarder)
    with pytest.raises(RuntimeError, match="stopped"):
        QuarantineRecovery(spark, folder).run(
            forwarder.quarantine.read(), forward_and_fail
        )
    assert [recover_requests(forwarder), recover_requests(forwarder)] == [1, 0]
    assert len(transport.keys()) == 1
    assert_same_rows(forwarder.delivery.recorded().select("version_id"), [(7,)])


def test_anti_joins_do_not_broadcast_seen_or_recovered_addresses(spark, land, folder):
    events = build_people_log("ann", "bo").captured()
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    for batch in (events[2:], events[:2]):
        run(
            decode_stream,
            land(batch),
            lambda log, label: record_plan(log.events),
            folder,
        )
    quarantine_df = create_df(spark, events[2:], SCHEMAS["binlog_events"]).selectExpr(
        "*", "'no_format' AS fault"
    )
    recovery = QuarantineRecovery(spark, folder)
    assert recovery.run(quarantine_df, lambda log, label: None) == 2
    record_plan(recovery.outstanding(quarantine_df))
    assert [("LeftAnti" in plan, "Broadcast" in plan) for plan in plans[1:]] == [
        (True, False)
    ] * 2


def test_streaming_after_batch_load_appends_only_new_changes(spark, land, folder):
    table = ChangeTable(spark, folder)
    table.load(create_events_df(spark, build_people_log("ann")))
    run(followers.follow_events, land(build_people_log("ann", "bo").captured()), table)
    assert_same_rows(
        table.changes().select("new_cells"), [('["1","ann"]',), ('["2","bo"]',)]
    )


def test_restart_keeps_initial_start_position_and_config_versions_apply_from_effective_time(
    spark, land, tmp_path, folder
):
    def build_column_filter_config(ordinal):
        return json.dumps({"filter": {"filters": [{"columns": [ordinal]}]}})

    log = build_people_log("before", "ann", "bo", "cy")
    versions_dir = tmp_path / "edits"
    events = [
        (*row[:3], NOON + timedelta(hours=hour), row[4])
        for hour, row in enumerate(log.captured())
    ]
    versions = [
        (7, 1, events[5][3], build_column_filter_config(0)),
        (8, 1, events[5][3], "{"),
        (9, 2, NOON, "{}"),
    ]
    versions_dir.mkdir()
    history = ConfigHistory(
        create_df(
            spark, [(1, 1, build_column_filter_config(1))], SCHEMAS["forward_configs"]
        ),
        str(versions_dir),
        folder,
    )
    forwarder = Forwarder(
        spark, history.rules(), RecordingTransport(tmp_path / "journal"), folder
    )
    for batch, start_pos in ((events[:4], events[3][2]), (events[4:], log.end)):
        forwarder.start_at(create_df(spark, [(1, log.name, start_pos)], STARTS_SCHEMA))
        run(followers.forward_stream, land(batch), forwarder, history.rules)
        pq.write_table(
            create_arrow_table(versions, SCHEMAS["config_versions"]),
            versions_dir / f"{start_pos}.parquet",
        )
    sent_df = forwarder.delivery.recorded().selectExpr(
        "version_id", "get_json_object(body, '$[0].columns[0]')"
    )
    assert_same_rows(sent_df, [(None, "ann"), (None, "bo"), (7, "4")])
    assert_same_rows(
        history.versions.read().where("verdict != 'ok'").select("version_id"), [(8,)]
    )


def test_file_stream_reports_every_file_and_forwards_only_new_events_after_append(
    spark, tmp_path, folder
):
    logs_dir = tmp_path / "logs"
    transport = RecordingTransport(tmp_path / "journal")
    log = build_people_log("ann", "bo")
    invalid_files = {
        "1/bin.000002": b"",
        "1/.junk.000003": b"text",
        "db-a/bin.000001": log.content(),
    }
    for files in (
        invalid_files | {"1/_bin.000001": log.content()[:-1]},
        {"1/_bin.000001": log.content()},
    ):
        for name, content in files.items():
            (logs_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (logs_dir / name).write_bytes(content)
            os.utime(logs_dir / name, (0, 0))
        forwarder = Forwarder(spark, FixedRules(), transport, folder)
        run(
            followers.forward_log_files,
            stream_log_files(spark, str(logs_dir)),
            forwarder,
        )
    assert transport.keys() == [
        f"1/_bin.000001/{position}" for position in list(log.events)[2:]
    ]
    expected_statuses = [
        ("bin.000002", "no_magic"),
        (".junk.000003", "no_magic"),
        ("db-a/bin.000001", "bad_path"),
    ]
    expected_statuses += [("_bin.000001", "bad_tail"), ("_bin.000001", "ok")]
    assert_same_rows(
        forwarder.files.read().select("log_file", "verdict"), expected_statuses
    )


def test_restarted_forwarder_restores_table_maps_and_sends_no_duplicates(
    spark, land, tmp_path, folder
):
    log = build_people_log("ann")
    log.format(checksum_kind=1, id_bytes=4)
    log.rows(PEOPLE_TABLE, "insert", [encode_person_row(2, "bo")])
    events = log.captured()
    transport = RecordingTransport(tmp_path / "journal")
    for batch in (events[:4], events[2:], []):
        run(
            followers.forward_stream,
            land(batch),
            Forwarder(spark, FixedRules(), transport, folder),
        )
    assert transport.keys() == [f"1/{log.name}/{events[index][2]}" for index in (2, 4)]


def test_hook_failure_stops_stream_and_batch_is_replayed_on_restart(
    spark, land, folder
):
    log, calls = build_people_log("ann"), []
    log.event(30, b"")

    def hook(events_df, label):
        calls.append(
            (
                label,
                collect_rows(
                    summarize_events(events_df)
                    .orderBy("start_pos")
                    .select("detail", "change_count")
                ),
            )
        )
        if len(calls) == 1:
            raise RuntimeError("the hook gave up")

    with pytest.raises(StreamingQueryException, match="the hook gave up"):
        run(on_events, land(log.captured()), hook, folder)
    run(on_events, land([]), hook, folder)
    assert (
        calls
        == [
            (
                "events-0",
                [("5.7.14-log", None), ("app.people", None), ("app.people", 1)],
            )
        ]
        * 2
    )
    assert_same_rows(
        StoredTable(spark, f"{folder}/quarantine", "fault string").read(),
        [("no_table_map",)],
    )


def test_changes_are_deduplicated_across_archive_and_stream(spark, land, folder):
    archived_log = build_people_log("ann")
    table = ChangeTable(spark, folder)
    table.add_files(
        create_archive_df(spark, {1: (archived_log, archived_log.content())}), "archive"
    )
    run(
        followers.follow_events,
        land(build_people_log("ann", "bo", "cy").captured()),
        table,
    )
    assert_same_rows(
        table.summary().select("table_name", "archived_rows", "streamed_rows"),
        [("people", 1, 2)],
    )
    extended_log = build_people_log("ann", "bo", "cy", "di")
    table.add_files(
        create_archive_df(spark, {2: (extended_log, extended_log.content())}), "later"
    )
    assert_same_rows(
        table.summary().select("table_name", "archived_rows", "streamed_rows"),
        [("people", 2, 2)],
    )


def test_each_change_comes_from_first_ingested_file_containing_it(
    spark, tmp_path, folder
):
    source_dir = tmp_path / "logs" / "1"
    source_dir.mkdir(parents=True)
    for names_by_file_id in [{1: ["a"], 2: ["b", "b"]}, {3: ["c", "c", "c"]}]:
        for file_id, names in names_by_file_id.items():
            (source_dir / f"{file_id}@bin.000001").write_bytes(
                build_people_log(*names).content()
            )
        run(
            followers.follow_log_files,
            stream_log_files(spark, str(source_dir.parent)),
            ChangeTable(spark, folder),
        )
    table = ChangeTable(spark, folder)
    expected = [(1, '["1","a"]'), (2, '["2","b"]'), (3, '["3","c"]')]
    assert_same_rows(table.changes().select("file_id", "new_cells"), expected)
    assert_same_rows(
        table.files.read().select("file_id", "label"),
        [(1, "files-0"), (2, "files-0"), (3, "files-1")],
    )


def test_late_change_fills_missing_columns_without_overwriting_values_or_restoring_deleted_rows(
    spark, land, folder
):
    on_time_changes = [
        build_change(30, [1, ABSENT, ABSENT], [ABSENT, "renamed", ABSENT]),
        build_change(40, old=[2, ABSENT, ABSENT]),
    ]
    late_changes = [
        build_change(10, new=[1, "ann", 40]),
        build_change(20, new=[2, "bo", 50]),
    ]
    for batch in (on_time_changes, late_changes):
        run(
            followers.follow_changes, land(batch, "row_changes"), Replica(spark, folder)
        )
    assert_same_rows(
        Replica(spark, folder).rows().select("cells", "start_pos"),
        [('["1","renamed","40"]', 30)],
    )


def test_rates_count_each_change_once_regardless_of_arrival_order(spark, land, folder):
    first_change = build_change(10, new=[1])
    on_time_change = build_change(
        20, [1], [1], received_at=NOON + timedelta(seconds=600)
    )
    late_change = build_change(30, old=[1], received_at=NOON + timedelta(days=9))
    for batch in (
        [first_change, first_change, late_change],
        [late_change],
        [first_change, on_time_change],
    ):
        run(ChangeRates(spark, folder).follow, land(batch, "row_changes"))
    assert_same_rows(
        ChangeRates(spark, folder).counts(), [("app", "people", NOON, 1, 1, 1, 1)]
    )


def test_rates_do_not_double_count_after_post_write_failure(
    spark, land, folder, monkeypatch
):
    original_replace = StoredTable.replace
    first_change = build_change(10, new=[1])

    def replace_and_fail(*args):
        original_replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "replace", replace_and_fail)
        run(ChangeRates(spark, folder).follow, land([first_change], "row_changes"))
    run(
        ChangeRates(spark, folder).follow,
        land([first_change, build_change(20, new=[2])], "row_changes"),
    )
    assert_same_rows(ChangeRates(spark, folder).counts().select("inserts"), [(2,)])


def test_positions_never_move_backwards(spark, land, folder):
    newer_log = build_people_log(name="bin.1000000")
    older_log = build_people_log("ann", name="bin.999999")
    uncommitted_log = build_people_log(source_id=2)
    newer_log.statement("ROLLBACK")
    begin_pos = newer_log.statement("BEGIN")
    older_log.commit()
    for batch in (
        newer_log.captured() + uncommitted_log.captured(),
        older_log.captured() + newer_log.captured()[:1],
    ):
        run(ReadPositions(spark, folder).follow, land(batch))
    expected = [
        (1, newer_log.name, newer_log.end, newer_log.name, begin_pos),
        (2, uncommitted_log.name, uncommitted_log.end, None, None),
    ]
    assert_same_rows(ReadPositions(spark, folder).positions(), expected)
