"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from rowtide.operators import forecasts, profiles
from rowtide.plans import forwarding, logs, replicas
from rowtide.plans.forwarding import TRAINING_END, TRAINING_START
from rowtide.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.model import capture
from tests.model.capture import group_by
from tests.model.replicas import filter_changes_with_row_id


def mean_squared_error(pairs):
    return fmean((actual - predicted) ** 2 for actual, predicted in pairs)


def test_distinct_row_estimate_is_exact_at_low_cardinality(spark, awkward_dir):
    changes = filter_changes_with_row_id(capture.load(awkward_dir).changes)
    distinct_rows = {
        (*c.names, day, c.source_id, c.row_id)
        for c in changes
        for day in (str(c.event_time.date()), "all")
    }
    expected = [
        (*key, count)
        for key, count in Counter(row[:3] for row in distinct_rows).items()
    ]
    assert_same_rows(replicas.distinct_rows_approx(spark, awkward_dir), expected)


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    changes_df = spark.range(400_000).selectExpr(
        *(
            "id % 2 AS source_id",
            "'app' AS db_name",
            "'people' AS table_name",
            "'update' AS op",
        ),
        "TIMESTAMP_NTZ '2025-03-03' + INTERVAL 1 DAY * (id DIV 200000) AS event_time",
        "array(named_struct('i', id % 300000 DIV 2)) AS old_image",
        "old_image AS new_image",
    )
    estimates = sorted(collect_rows(profiles.estimate_distinct_rows(changes_df)))
    assert [row[-1] for row in estimates] == pytest.approx(
        [200_000, 200_000, 300_000], rel=0.03
    )
    assert_same_rows(
        profiles.estimate_distinct_rows(changes_df.union(changes_df).repartition(5)),
        estimates,
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    by_source = group_by(
        (e for e in capture.load(awkward_dir).events if e.whole), lambda e: e.source_id
    )
    rows = collect_rows(logs.capture_lag_quantiles(spark, awkward_dir))
    assert len(rows) == len(by_source)
    for source, count, *estimates, max_lag in rows:
        lags = sorted(
            (e.received_at - e.time) // timedelta(microseconds=1)
            for e in by_source[source]
        )
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_volume_forecast_beats_mean_baseline_without_data_leakage(spark, data_root):
    changes_df = read_table(spark, f"{data_root}/sf0.1", "row_changes")
    events = set(
        collect_rows(
            changes_df.select(
                "db_name", "event_time", "source_id", "log_file", "start_pos"
            )
        )
    )
    hourly_counts = Counter(
        (database, time.replace(minute=0, second=0)) for database, time, *_ in events
    )
    training_counts = Counter(
        database
        for database, time, *_ in events
        if TRAINING_START <= time < TRAINING_END
    )

    rows = collect_rows(forwarding.volume_forecast(spark, f"{data_root}/sf0.1"))
    hours = [TRAINING_END + timedelta(hours=offset) for offset in range(96)]
    observed = [
        (name, hour, hourly_counts[name, hour])
        for name in sorted(training_counts)
        for hour in hours
    ]
    assert sorted(row[:3] for row in rows) == observed
    for database, forecast in group_by(rows, lambda row: row[0]).items():
        assert min(row[3] for row in forecast) >= 0
        if training_counts[database] >= 1000:
            baseline = training_counts[database] / 240
            assert mean_squared_error(
                row[2:] for row in forecast
            ) < 0.7 * mean_squared_error((row[2], baseline) for row in forecast)

    history_df = changes_df.where(f"event_time < TIMESTAMP_NTZ '{TRAINING_END}'")
    assert_same_rows(
        forecasts.forecast_volume(history_df, TRAINING_START, 240, 96),
        [(*row[:2], 0, row[3]) for row in rows],
    )


def test_failure_risk_beats_base_rate_baseline(spark, data_root):
    attempts = capture.load(f"{data_root}/sf0.1").attempts
    base_rate = fmean(
        attempt.failed for attempt in attempts if attempt.posted_at < TRAINING_END
    )
    rows = collect_rows(forwarding.post_failure_model(spark, f"{data_root}/sf0.1"))
    test_labels = [
        (attempt.attempt_id, attempt.failed)
        for attempt in attempts
        if attempt.posted_at >= TRAINING_END
    ]
    assert sorted(row[:2] for row in rows) == sorted(test_labels)
    assert all(0 <= risk <= 1 for _, _, risk in rows)
    assert mean_squared_error(row[1:] for row in rows) < 0.8 * mean_squared_error(
        (row[1], base_rate) for row in rows
    )


def test_failure_risk_has_no_leakage_from_current_or_future_outcomes(
    spark, awkward_dir
):
    cutoff = f"TIMESTAMP_NTZ '{TRAINING_END + timedelta(minutes=5)}'"
    attempts_df = read_table(spark, awkward_dir, "post_attempts")
    attempts_df = attempts_df.withColumn(
        "dest", expr(f"if(posted_at >= {cutoff} AND attempt_id % 3 = 0, 'new', dest)")
    )
    altered_df = attempts_df.withColumn(
        "http_status", expr(f"if(posted_at >= {cutoff}, 200, http_status)")
    )
    up_to_cutoff_df = attempts_df.where(f"posted_at <= {cutoff}")
    risks_df, altered_risks_df = (
        forecasts.predict_failure_risk(df, TRAINING_END)
        .join(up_to_cutoff_df, "attempt_id", "left_semi")
        .drop("failed")
        for df in (attempts_df, altered_df)
    )
    expected = collect_rows(risks_df)
    assert expected and all(0 <= risk <= 1 for _, risk in expected)
    assert_same_rows(altered_risks_df, expected)
