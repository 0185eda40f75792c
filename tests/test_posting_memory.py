"""Tests that a posting task buffers a bounded number of requests at any input size. No test opens a connection."""

import gc
import time

from pyspark.sql.functions import expr, rpad

from rowtide.sinks.delivery import DeliverySink
from rowtide.sinks.posting import RetryPolicy
from rowtide.sinks.transports import ScriptedTransport
from rowtide.workspace import register_pickle_by_value
from tests.compare import assert_same_rows, collect_rows

register_pickle_by_value(__name__)

MANY, FEW = 25_000, 10_000
LONG_BYTES, MANY_LONG, FEW_LONG = 2**16, 640, 260


class MemoryTrackingTransport(ScriptedTransport):
    """Uses the error field to report the process's live request count at the first post and the time of each post."""

    held = None

    def post(self, request):
        self.held = self.held or sum(
            type(obj) is type(request) for obj in gc.get_objects()
        )
        return (
            super().post(request)._replace(error=f"{self.held} {time.monotonic_ns()}")
        )


def create_requests_df(spark, count, *extra_exprs):
    key_exprs = "1L AS source_id", "'b.1' AS log_file", "id AS start_pos"
    return spark.range(count, numPartitions=1).selectExpr(
        *key_exprs, "'there' AS dest", "string(id) AS body", *extra_exprs
    )


def get_max_buffered_requests(sink):
    return sink.receipts.read().selectExpr("max(int(split(error, ' ')[0]))").first()[0]


def get_sent_positions(sink):
    sorted_receipts_df = sink.receipts.read().orderBy(
        expr("bigint(split(error, ' ')[1])")
    )
    return [
        position for (position,) in collect_rows(sorted_receipts_df.select("start_pos"))
    ]


def test_long_lanes_interleave_in_one_task_with_bounded_memory(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    sink = DeliverySink(spark, folder, MemoryTrackingTransport())
    sink.send_in_log_order(
        create_requests_df(spark, MANY, "id % 2 AS config_id"), ["config_id"]
    )
    sent_positions = get_sent_positions(sink)
    assert get_max_buffered_requests(sink) <= FEW
    assert {position % 2 for position in sent_positions[:FEW]} == {0, 1}
    assert sorted(sent_positions, key=lambda position: position % 2) == [
        *range(0, MANY, 2),
        *range(1, MANY, 2),
    ]


def test_large_source_preserves_order_with_bounded_memory(spark, folder):
    sink = DeliverySink(spark, folder, MemoryTrackingTransport())
    sink.send_in_log_order(create_requests_df(spark, MANY), ["source_id"])
    assert get_max_buffered_requests(sink) <= FEW
    assert get_sent_positions(sink) == [*range(MANY)]


def test_records_all_retries_and_dead_letters_with_bounded_memory(spark, folder):
    responses_expr = "CASE id % 100 WHEN 0 THEN array(500) WHEN 1 THEN array(500, 500, 503) END AS context"
    sink = DeliverySink(
        spark, folder, MemoryTrackingTransport(), RetryPolicy(pause_seconds=0)
    )
    sink.send(create_requests_df(spark, MANY, responses_expr))
    assert get_max_buffered_requests(sink) <= FEW
    outcomes_df = sink.receipts.read().groupBy("tries", "delivered").count()
    assert_same_rows(
        outcomes_df,
        [(1, True, MANY * 98 // 100), (2, True, MANY // 100), (3, False, MANY // 100)],
    )


def test_restart_sends_only_new_batch_with_bounded_memory(spark, folder):
    requests_df = create_requests_df(spark, MANY)
    for label, predicate in [
        ("first", "start_pos < 5"),
        ("first", "start_pos < 5"),
        ("second", "start_pos >= 5"),
    ]:
        sink = DeliverySink(spark, folder, MemoryTrackingTransport())
        sink.send_in_log_order(
            requests_df.where(predicate), ["source_id"], label, may_hold=True
        )
    assert get_max_buffered_requests(sink) <= FEW
    assert get_sent_positions(sink) == [*range(MANY)]


def test_posts_large_table_with_bounded_memory(spark, folder):
    sink = DeliverySink(spark, folder, MemoryTrackingTransport())
    sink.send_rows(spark.range(MANY, numPartitions=1), "there", ["id"])
    assert get_max_buffered_requests(sink) <= FEW
    assert_same_rows(
        sink.recorded().select("body"), [(f'{{"id":{key}}}',) for key in range(MANY)]
    )


def test_large_payloads_interleave_across_lanes_with_bounded_memory(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    requests_df = create_requests_df(
        spark, MANY_LONG, "id % 8 AS config_id"
    ).withColumn("body", rpad("body", LONG_BYTES, " "))
    sink = DeliverySink(spark, folder, MemoryTrackingTransport())
    sink.send_in_log_order(requests_df, ["config_id"], "batch", may_hold=True)
    sent_positions = get_sent_positions(sink)
    assert get_max_buffered_requests(sink) <= FEW_LONG
    assert {position % 8 for position in sent_positions[:FEW_LONG]} == {*range(8)}
    for lane in range(8):
        assert [position for position in sent_positions if position % 8 == lane] == [
            *range(lane, MANY_LONG, 8)
        ]


def test_posts_wide_rows_intact_from_large_arrow_batch_with_bounded_memory(
    spark, folder, configure
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": 2**26})
    df = spark.range(MANY_LONG, numPartitions=1).selectExpr(
        "id", f"rpad(string(id), {LONG_BYTES}) AS note"
    )
    sink = DeliverySink(spark, folder, MemoryTrackingTransport())
    sink.send_rows(df, "there", ["id"])
    assert get_max_buffered_requests(sink) <= FEW_LONG
    expected = [
        (f'{{"id":{key},"note":"{key:<{LONG_BYTES}}"}}',) for key in range(MANY_LONG)
    ]
    assert_same_rows(sink.recorded().select("body"), expected)
