"""At-least-once delivery of JSON bodies to HTTP receivers, with a persisted receipt per request."""

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
    url_encode,
    when,
)

from rowtide.functions.positions import EVENT_POSITION, LOG_BUCKETS, file_number
from rowtide.functions.sql import quoted
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import OrderedGroups
from rowtide.schemas import EVENT_KEY
from rowtide.sinks.posting import (
    LANE_RUN_BYTES,
    MIN_REQUEST_BYTES,
    OUTCOME_SCHEMA,
    RetryPolicy,
    post_partitions,
)
from rowtide.sinks.tables import StoredTable
from rowtide.sinks.transports import Transport
from rowtide.workspace import materialize, scratch_scope

# Time a lane may spend on failures in one wave before it is suspended. The timeout quadruples each round.
STALL_TIMEOUT_SECONDS = 1.0
_MAX_ROUNDS_BEFORE_DEFERRAL = 2


class DeliverySink:
    """Posts requests (rows with ``dest`` and ``body`` columns) from the executors.

    A receipt with each request's other columns and its outcome is written to ``folder``. A request that exhausts
    its retries does not block others: its receipt retains the body and goes to the dead-letter partition.
    Pass ``request_schema`` to make the receipts readable before anything has been sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transport: Transport,
        retry: RetryPolicy = RetryPolicy(),
        wave_size: int = 100_000,
        request_schema: str | None = None,
    ):
        self.transport = transport
        self.retry = retry
        self.wave_size = wave_size
        schema = (
            request_schema
            and f"{request_schema}, {OUTCOME_SCHEMA}, stalled_wave string, delivered boolean"
        )
        self.receipts = StoredTable(spark, folder, schema, partition_by=["delivered"])
        self.backlog = StoredTable(spark, f"{folder}/backlog", request_schema)

    def send(
        self,
        requests: DataFrame,
        key_columns: Sequence[str] = EVENT_KEY,
        label: str = "",
    ) -> None:
        """Post all requests in parallel, in no particular order.

        ``key_columns`` form the idempotency key sent to the receiver. Nothing is sent if a delivery with the
        same non-empty ``label`` has already completed.
        """
        self._record(
            post_partitions(
                _with_request_key(requests, key_columns), self.transport, self.retry
            ),
            label,
        )

    @scratch_scope()
    def send_in_log_order(
        self,
        requests: DataFrame,
        lane: Sequence[str],
        label: str = "",
        may_hold: bool = False,
    ) -> None:
        """Post requests with the same ``lane`` key sequentially in log order, running lanes concurrently.

        ``requests`` is read more than once, so it should come from a stored table. Large lanes are sent in
        waves (batches of ``wave_size`` requests) as consecutive Spark jobs. This bounds both a task's input and
        the number of requests resent after an executor or job failure.

        A lane whose receiver keeps failing is suspended and resumes in a later round, after the others finish.
        With ``may_hold``, requests still pending after two rounds are deferred to ``backlog`` for the next call.
        """
        label = label or uuid.uuid4().hex
        if self.backlog.holds(label):
            return
        # Wave labels include the backlog version so a wave with different contents is never skipped as already sent.
        backlog_version = self.backlog.version()
        pending = (
            requests.unionByName(self.backlog.read()) if backlog_version else requests
        )
        for round_idx in range(_MAX_ROUNDS_BEFORE_DEFERRAL) if may_hold else count():
            if (
                pending := self._take_turn(
                    pending,
                    lane,
                    f"{label}.{backlog_version}.{round_idx}",
                    STALL_TIMEOUT_SECONDS * 4**round_idx,
                )
            ) is None:
                break
        if pending is not None or backlog_version:
            self.backlog.replace(
                requests.limit(0) if pending is None else pending, label
            )

    def send_rows(
        self, df: DataFrame, dest: str, key_columns: Sequence[str], label: str = ""
    ) -> None:
        """Post each row of a plain table as one JSON object, with keys sorted and nulls preserved."""
        row_struct = struct(*map(quoted, sorted(df.columns, key=str.encode)))
        body = to_json(row_struct, {"ignoreNullFields": "false", "timeZone": "UTC"})
        self.send(
            df.select(
                *map(quoted, key_columns), lit(dest).alias("dest"), body.alias("body")
            ),
            key_columns,
            label,
        )

    def dead_letters(self) -> DataFrame:
        """Return the undelivered requests with their ``body``, ``last_status`` and ``error``."""
        return self.receipts.read().where("NOT delivered")

    def recorded(self) -> DataFrame:
        """Return the receipts with the ``dest``, ``headers`` and ``body`` recorded by a fake transport."""
        renames = {
            "recorded_url": "dest",
            "recorded_headers": "headers",
            "recorded_body": "body",
        }
        return self.receipts.read().drop("dest", "body").withColumnsRenamed(renames)

    def _take_turn(
        self, requests: DataFrame, lane: Sequence[str], label: str, stall_timeout: float
    ) -> DataFrame | None:
        """Send one round of waves and return any stalled lanes' unsent requests, using the receipts' stall positions."""
        num_partitions = requests.sparkSession.sparkContext.defaultParallelism
        stalled_lanes = None
        for wave_idx, wave in enumerate(self._waves(requests, lane)):
            wave_label = f"{label}.{wave_idx}"
            active_requests = (
                wave if stalled_lanes is None else stalled_lanes.join(wave, "left_anti")
            )
            ordered = _interleave_lanes(
                active_requests.repartition(num_partitions, *lane), lane
            )
            self._record(
                post_partitions(
                    _with_request_key(ordered, EVENT_KEY),
                    self.transport,
                    self.retry,
                    lane,
                    stall_timeout,
                ),
                wave_label,
            )
            stalls = self.receipts.read([wave_label]).where(
                col("stalled_wave") == wave_label
            )
            if stalls.count():
                stalls = stalls.selectExpr(*lane, f"{EVENT_POSITION} AS sent_to")
                stalled_lanes = Lookup(
                    materialize(
                        stalls
                        if stalled_lanes is None
                        else stalls.union(stalled_lanes.table)
                    ),
                    lane,
                )
        return stalled_lanes and materialize(
            stalled_lanes.join(requests, "left_semi", f"{EVENT_POSITION} > sent_to")
        )

    def _record(self, posted: DataFrame, label: str) -> None:
        delivered = col("last_status").eqNullSafe(200)
        outcome_columns = {
            "stalled_wave": when(col("stalls_lane"), label),
            "delivered": delivered,
            "body": when(~delivered, col("body")),
        }
        self.receipts.append(
            posted.withColumns(outcome_columns).drop(
                "request_key", "context", "stalls_lane"
            ),
            label,
        )

    def _waves(self, requests: DataFrame, lane: Sequence[str]) -> Iterator[DataFrame]:
        max_lane_size = (
            requests.groupBy(*lane).count().agg(F.max("count")).first()[0] or 0
        )
        if max_lane_size <= self.wave_size:
            yield requests
            return
        with_position = requests.selectExpr("*", f"{EVENT_POSITION} AS place")
        numbered = OrderedGroups.all_split(
            with_position, lane, ["place"], LOG_BUCKETS
        ).scan(totals={"turn": "1"})
        waves = numbered.rows.selectExpr(
            "* EXCEPT (place, turn)", f"(turn - 1) DIV {self.wave_size} AS wave"
        )
        materialized = materialize(
            waves.hint("rebalance", "wave"), partition_by=["wave"]
        )
        for wave_idx in range(math.ceil(max_lane_size / self.wave_size)):
            yield materialized.where(f"wave = {wave_idx}").drop("wave")


def _interleave_lanes(requests: DataFrame, lane: Sequence[str]) -> DataFrame:
    """Sort each lane in log order and interleave lanes within a partition, since a task's request buffer is bounded."""
    lane_window = Window.partitionBy(*lane).orderBy(expr(file_number()), "start_pos")
    cumulative_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    request_bytes = greatest(octet_length("body"), lit(MIN_REQUEST_BYTES))
    with_offset = requests.withColumn(
        "place_in_lane", F.sum(request_bytes).over(cumulative_window) - 1
    )
    chunk_idx = expr(f"place_in_lane DIV {LANE_RUN_BYTES}")
    return with_offset.sortWithinPartitions(chunk_idx, *lane, "place_in_lane").drop(
        "place_in_lane"
    )


def _with_request_key(requests: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    request_key = concat_ws(
        "/", *(url_encode(col(quoted(name)).cast("string")) for name in key_columns)
    )
    return requests.withColumn("request_key", request_key)
