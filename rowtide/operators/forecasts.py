"""Lightweight models for delivery planning. Both are fitted with aggregations only, with no iterative training."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lag, lead, lit

from rowtide.functions import times
from rowtide.functions.sql import Sql
from rowtide.operators.attempts import POST_TIME_BUCKETS, SUCCEEDED
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import OrderedGroups
from rowtide.schemas import EVENT_KEY
from rowtide.workspace import materialize

# Pseudo-count given to the prior when smoothing a fine-grained estimate toward a coarser one.
_PRIOR_WEIGHT = 10
_IS_WEEKEND = "weekday(hour_start) >= 5"
# Ordered from coarse to fine. run_age is the log of the run's duration in seconds, or a sentinel for the first run.
_RISK_FEATURES = ("dest", "is_failing", "run_age")
_UNBROKEN_RUN_AGE = 99


def forecast_volume(
    changes: DataFrame, start: datetime, training_hours: int, horizon_hours: int
) -> DataFrame:
    """Return ``actual`` and ``predicted`` row event counts per database for each hour after the training period.

    The forecast is the training mean multiplied by an hour-of-day factor and a weekday/weekend factor.
    Both factors are shrunk toward 1, so the forecast for a low-volume database stays close to its mean.
    """
    series = (
        _count_hourly_events(changes, start, training_hours + horizon_hours)
        .where(f"first_hour_no < {training_hours}")
        .selectExpr("*", f"if(hour_no < {training_hours}, actual, NULL) AS seen")
    )
    db_window = Window.partitionBy("db_name")
    prev_count, next_count = (
        coalesce(shift("seen").over(db_window.orderBy("hour_no")), "seen")
        for shift in (lag, lead)
    )
    smoothed = (prev_count + 2 * col("seen") + next_count) / 4
    daily = _seasonal_factor("smoothed", "hour(hour_start)")
    weekly = _seasonal_factor("seen", _IS_WEEKEND)
    return (
        series.withColumns({"mean": avg("seen").over(db_window), "smoothed": smoothed})
        .withColumn("predicted", col("mean") * daily * weekly)
        .where("seen IS NULL")
        .select("db_name", "hour_start", "actual", "predicted")
    )


def predict_failure_risk(attempts: DataFrame, train_until: datetime) -> DataFrame:
    """Return the ``failed`` label and predicted ``risk`` for each attempt at or after ``train_until``.

    Failures occur in runs, so the features are the destination, whether the previous post failed, and the
    duration of the current run. The risk is the training failure rate for that feature combination, smoothed
    hierarchically toward the rates of coarser groups. Features are derived from strictly earlier posts only.
    """
    features = materialize(_build_risk_features(attempts))
    is_training = f"posted_at < {times.literal(train_until)}"
    counts = features.groupBy(*_RISK_FEATURES).agg(
        *(
            expr(f"sum(if({is_training}, {name}, 0)) AS {name}")
            for name in ("posts", "failures")
        )
    )
    risk = lit(0.5)
    for depth in range(1, len(_RISK_FEATURES) + 1):
        window = Window.partitionBy(*_RISK_FEATURES[:depth])
        weight = 1 if depth == 1 else _PRIOR_WEIGHT
        risk = (F.sum("failures").over(window) + weight * risk) / (
            F.sum("posts").over(window) + weight
        )
    model = Lookup(
        materialize(counts.select(*_RISK_FEATURES, risk.alias("risk"))), _RISK_FEATURES
    )
    return (
        attempts.where(f"NOT {is_training}")
        .join(model.join(features), ["dest", "posted_at"])
        .selectExpr("attempt_id", f"NOT {SUCCEEDED} AS failed", "risk")
    )


def _count_hourly_events(changes: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return zero-filled hourly event counts as ``actual``, for each database with events in the time range."""
    first_hour = times.epoch_hour(times.literal(start))
    dense_counts = (
        f"transform(sequence(0, {hours - 1}), hour_no -> coalesce(counts[hour_no], 0L))"
    )
    return (
        changes.selectExpr(
            "db_name",
            *EVENT_KEY,
            f"int({times.epoch_hour('event_time')} - {first_hour}) AS hour_no",
        )
        .where(f"hour_no >= 0 AND hour_no < {hours}")
        .distinct()
        .groupBy("db_name", "hour_no")
        .count()
        .groupBy("db_name")
        .agg(expr("map_from_entries(collect_list(struct(hour_no, count))) AS counts"))
        .selectExpr("db_name", "array_min(map_keys(counts)) AS first_hour_no", "counts")
        .selectExpr(
            "* EXCEPT (counts)", f"posexplode({dense_counts}) AS (hour_no, actual)"
        )
        .selectExpr(
            "*",
            f"{times.timestamp(f'({first_hour} + hour_no) * {times.HOUR}')} AS hour_start",
        )
    )


def _seasonal_factor(value_col: str, season: Sql) -> Column:
    """Return the smoothed ratio of the training mean for the row's ``season`` to the database's ``mean``."""
    window = Window.partitionBy("db_name", expr(season))
    expected = count(value_col).over(window) * col("mean")
    return (coalesce(F.sum(value_col).over(window), lit(0)) + _PRIOR_WEIGHT) / (
        expected + _PRIOR_WEIGHT
    )


def _build_risk_features(attempts: DataFrame) -> DataFrame:
    """Count ``posts`` and ``failures`` per destination and timestamp, and add features from earlier posts."""
    post_counts = attempts.groupBy("dest", "posted_at").agg(
        count("*").alias("posts"), expr(f"count_if(NOT {SUCCEEDED}) AS failures")
    )
    history = OrderedGroups.all_split(
        post_counts, ["dest"], ["posted_at"], POST_TIME_BUCKETS
    ).scan(
        before={
            "failed_at": "if(failures > 0, posted_at, NULL)",
            "passed_at": "if(failures = 0, posted_at, NULL)",
        }
    )
    run_seconds = (
        "CAST(posted_at - if(is_failing, passed_at, failed_at) AS DECIMAL(19, 6))"
    )
    return history.rows.selectExpr(
        *post_counts.columns,
        "coalesce(failed_at > passed_at, failed_at IS NOT NULL) AS is_failing",
        f"coalesce(floor(ln({run_seconds})), {_UNBROKEN_RUN_AGE}) AS run_age",
    )
