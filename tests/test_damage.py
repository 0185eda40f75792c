"""Fuzz tests that randomly corrupt event payloads to check that malformed bytes never fail a job."""

import random

from rowtide.codes import MAGIC
from rowtide.functions import as_binary, as_double, as_timestamp, image_text
from rowtide.operators import changes, layouts
from rowtide.operators.events import EventLog
from rowtide.schemas import EVENT_KEY, EVENTS_SCHEMA
from rowtide.sources import log_files
from rowtide.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_rows
from tests.model import capture
from tests.model.capture import group_by
from tests.samples import create_df


def corrupt_payload(rng, data):
    """Return the event with up to three payload bytes overwritten, keeping its header and length intact."""
    data = bytearray(data)
    for _ in range(rng.choice([0, 0, 1, 1, 3]) if len(data) > 19 else 0):
        data[rng.randrange(19, len(data))] = rng.choice(
            [0, 1, 128, 251, 252, 253, 254, 255, rng.randrange(256)]
        )
    return bytes(data)


def test_corrupt_payloads_are_decoded_or_quarantined(spark, awkward_dir):
    rng = random.Random(5)
    complete_events = [
        event for event in capture.load(awkward_dir).events if event.whole
    ]
    rows = [
        (
            e.source_id + 10 * copy_index,
            e.log_file,
            e.start_pos,
            None,
            corrupt_payload(rng, e.event_bytes),
        )
        for copy_index in range(12)
        for e in complete_events
    ]
    log = EventLog.of(create_df(spark, rows, EVENTS_SCHEMA))

    fault_counts = dict(collect_rows(log.decoded().groupBy("fault").count()))
    assert sum(fault_counts.values()) == len(rows)
    assert fault_counts[None] > fault_counts["bad_payload"] > 100

    casts_expr = f"transform(image, c -> struct({as_double('c')}, {as_binary('c')}, {as_timestamp('c')}))"
    assert collect_rows(
        changes.explode_current_images(log.row_events()).selectExpr(
            f"max(hash({image_text('image')}, {casts_expr}))"
        )
    )
    assert collect_rows(layouts.catalog(log).selectExpr("max(hash(*))"))


def test_corrupt_events_are_validated_consistently_across_file_and_table_sources(
    spark, awkward_dir
):
    rng = random.Random(6)
    events_by_file = group_by(
        (event for event in capture.load(awkward_dir).events if event.whole),
        lambda e: e.address[:2],
    )
    rows = [
        (
            0,
            source + 10 * copy_index,
            name,
            None,
            MAGIC
            + b"".join(corrupt_payload(rng, event.event_bytes) for event in events),
        )
        for copy_index in range(6)
        for (source, name), events in events_by_file.items()
    ]
    files_df = create_df(spark, rows, SCHEMAS["binlog_files"])
    columns = [*EVENT_KEY, "fault", "change_count", "to_json(table_map)"]
    expected_df = (
        EventLog.of(log_files.split_into_events(files_df))
        .checked()
        .rows.selectExpr(*columns)
    )
    assert_same_rows(
        log_files.build_event_log(files_df).checked().rows.selectExpr(*columns),
        collect_rows(expected_df),
    )
