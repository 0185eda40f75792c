"""Tests for the command-line interface."""

import json

import pytest

from rowtide.cli import main
from rowtide.config import parse_config
from rowtide.jobs.change_tables import ChangeTable
from rowtide.sinks.tables import StoredTable
from rowtide.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.samples import NOON, create_events_df, create_df, build_people_log
from tests.transports import RecordingTransport


@pytest.fixture
def log_file(tmp_path):
    path = tmp_path / "logs" / "1" / "bin.000001"
    path.parent.mkdir(parents=True)
    path.write_bytes(build_people_log("ann", "bo").content())
    return path


def test_sample_config_command_prints_valid_config(capsys):
    assert main(["sample-config"]) == 0
    assert parse_config(capsys.readouterr().out).rules


def test_forward_fails_fast_on_invalid_config(tmp_path, folder, capsys):
    config_path = tmp_path / "config.json"
    config_path.write_text("{")
    assert (
        main(
            [
                "forward",
                "--config",
                str(config_path),
                "--logs",
                "nowhere",
                "--output",
                folder,
            ]
        )
        == 2
    )
    assert "bad_json" in capsys.readouterr().err


def test_follow_applies_config_to_log_directory(spark, log_file, tmp_path, folder):
    config_path = tmp_path / "config.json"
    rule = {"columns": [1], "where": {"left": "$$0", "op": ">", "right": 1}}
    config_path.write_text(
        json.dumps({"dest": "http://receiver.example", "filter": {"filters": [rule]}})
    )
    job_args = [
        "--logs",
        str(log_file.parents[1]),
        "--output",
        folder,
        "--follow",
        "once",
    ]
    for _ in range(2):
        assert (
            main(["forward", *job_args, "--config", str(config_path), "--dry-run"]) == 0
        )
    receipts_df = (
        StoredTable(spark, f"{folder}/dry-run/delivery")
        .read()
        .select("recorded_url", "recorded_body")
    )
    assert_same_rows(
        receipts_df,
        [
            (
                "http://receiver.example",
                '[{"database":"app","table":"people","columns":["bo"]}]',
            )
        ],
    )


def test_live_runs_after_dry_run_send_events_once_from_start_position(
    spark, log_file, folder, monkeypatch
):
    transport = RecordingTransport(f"{folder}.journal")
    last_pos = max(build_people_log("ann", "bo").events)
    monkeypatch.setattr("rowtide.cli.HttpTransport", lambda: transport)
    command = [
        "forward",
        "--logs",
        str(log_file.parents[1]),
        "--output",
        folder,
        "--start",
        f"1:bin.000001:{last_pos}",
    ]
    for flags in (["--dry-run"], [], []):
        assert main([*command, *flags]) == 0
    assert transport.keys() == [f"1/bin.000001/{last_pos}"]


def test_rerun_skips_already_processed_events(spark, tmp_path, folder, monkeypatch):
    transport = RecordingTransport(tmp_path / "journal")
    log = build_people_log("ann", "bo")
    monkeypatch.setattr("rowtide.cli.HttpTransport", lambda: transport)
    create_events_df(spark, log).write.parquet(events_path := str(tmp_path / "events"))
    listings_df = create_df(
        spark, [(1, NOON, log.name, str(max(log.events)))], SCHEMAS["log_listings"]
    )
    listings_df.write.parquet(listings_path := str(tmp_path / "listings"))
    for _ in range(2):
        assert (
            main(
                [
                    "forward",
                    "--events",
                    events_path,
                    "--output",
                    folder,
                    "--from-tail",
                    listings_path,
                ]
            )
            == 0
        )
    assert len(transport.keys()) == 1


def test_recovery_sends_event_received_before_its_table_map(
    spark, tmp_path, folder, monkeypatch
):
    transport = RecordingTransport(tmp_path / "journal")
    log = build_people_log("ann")
    monkeypatch.setattr("rowtide.cli.HttpTransport", lambda: transport)
    for batch in (log.captured()[2:], log.captured()[:2]):
        create_df(spark, batch, SCHEMAS["binlog_events"]).write.parquet(
            events_path := str(tmp_path / "events"), "append"
        )
        assert (
            main(
                [
                    "forward",
                    "--events",
                    events_path,
                    "--output",
                    folder,
                    "--follow",
                    "once",
                    "--recover",
                ]
            )
            == 0
        )
    assert transport.keys() == [f"1/{log.name}/{max(log.events)}"]


def test_recovery_is_rejected_with_interval_trigger(folder, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "--events",
                "nowhere",
                "--output",
                folder,
                "--follow",
                "1 minute",
                "--recover",
            ]
        )
    assert "--follow once" in capsys.readouterr().err


def test_dead_letters_cause_nonzero_exit_code(spark, log_file, folder):
    assert (
        main(
            [
                "forward",
                "--logs",
                str(log_file.parents[1]),
                "--output",
                folder,
                "--dest",
                "no url",
            ]
        )
        == 1
    )


def test_loading_log_directory_is_idempotent(spark, log_file, folder):
    for _ in range(2):
        assert (
            main(["load", "--logs", str(log_file.parents[1]), "--output", folder]) == 0
        )
    assert_same_rows(
        ChangeTable(spark, folder).changes().select("new_cells"),
        [('["1","ann"]',), ('["2","bo"]',)],
    )
