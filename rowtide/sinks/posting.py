"""Executor-side delivery: post each partition's requests, with retries."""

import logging
import math
import time
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.sinks.transports import Response, Request, Transport
from rowtide.workspace import limit_arrow_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Carries the request key, which is stable across retries and replays so that receivers can deduplicate.
IDEMPOTENCY_KEY_HEADER = "Idempotency-Key"

OUTCOME_SCHEMA = (
    "tries int, last_status int, error string, posted_at timestamp_ntz, "
    "recorded_url string, recorded_headers map<string,string>, recorded_body string"
)

_MAX_CONCURRENT_LANES = 64
# Each buffered body has several copies in memory, and Python strings use up to four bytes per character.
_MAX_BUFFERED_BYTES = 8 * 2**20
# As Python objects, a request and its outcome use over a kilobyte regardless of body size.
_MAX_BUFFERED_REQUESTS = 2**13
MIN_REQUEST_BYTES = _MAX_BUFFERED_BYTES // _MAX_BUFFERED_REQUESTS
# Interleaving a partition's lanes in chunks of this size lets the buffered requests keep every thread busy.
LANE_RUN_BYTES = _MAX_BUFFERED_BYTES // _MAX_CONCURRENT_LANES
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and exponential backoff. The delay doubles after each failure; only status 200 is a success."""

    tries: int = 3
    pause_seconds: float = 0.5

    def __post_init__(self):
        if self.tries < 1:
            raise ValueError("a request needs at least one try")


class _PostOutcome(NamedTuple):
    tries: int
    reply: Response
    posted_at: float
    stalls_lane: bool = False


def post_partitions(
    requests: DataFrame,
    transport: Transport,
    retry: RetryPolicy,
    lane: Sequence[str] = (),
    stall_timeout: float = math.inf,
) -> DataFrame:
    """Post each row's ``body`` to its ``dest`` and append the outcome columns.

    Without ``lane``, other requests proceed while one waits to be retried. Otherwise each lane is posted in
    partition order on its own thread. A lane stalls after spending more than ``stall_timeout`` seconds on
    failures: its last posted row has ``stalls_lane`` set, and its remaining rows are neither posted nor returned.
    """

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheduler = _LaneScheduler(transport, retry, stall_timeout)

        def post_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            pending = _build_requests(batch)
            lane_keys = zip(*(batch[name].to_pylist() for name in lane))
            return _build_receipts(
                batch,
                (
                    scheduler.post(pending, lane_keys)
                    if lane
                    else _post_with_retries(pending, transport, retry)
                ),
            )

        with closing(transport):
            yield from map(post_batch, _coalesce_batches(batches))

    limit_arrow_batches(requests.sparkSession)
    outcome_schema = StructType.fromDDL(f"{OUTCOME_SCHEMA}, stalls_lane boolean")
    return requests.mapInArrow(
        post_partition, StructType([*requests.schema.toNullable(), *outcome_schema])
    )


class _LaneScheduler:
    """Runs a task's lanes concurrently and tracks the seconds each has spent on failed or retried requests."""

    def __init__(self, transport: Transport, retry: RetryPolicy, stall_timeout: float):
        self.transport = transport
        self.retry = retry
        self.patience = stall_timeout
        self.lost = Counter()

    def post(
        self, requests: dict[int, Request], lane_keys: Iterator[tuple]
    ) -> dict[int, _PostOutcome]:
        by_lane = defaultdict(dict)
        for (row_idx, request), lane_key in zip(requests.items(), lane_keys):
            by_lane[lane_key][row_idx] = request
        with ThreadPoolExecutor(_MAX_CONCURRENT_LANES) as pool:
            return dict(
                item
                for outcomes in pool.map(self._post_in_turn, by_lane, by_lane.values())
                for item in outcomes.items()
            )

    def _post_in_turn(
        self, lane_key: tuple, requests: dict[int, Request]
    ) -> dict[int, _PostOutcome]:
        outcomes = {}
        with closing(deepcopy(self.transport)) as transport:
            for row_idx, request in requests.items():
                if self.lost[lane_key] > self.patience:
                    break
                start_time = time.monotonic()
                outcome = _post_with_retries({row_idx: request}, transport, self.retry)[
                    row_idx
                ]
                if (outcome.tries, outcome.reply.status) != (1, 200):
                    self.lost[lane_key] += time.monotonic() - start_time
                    outcome = outcome._replace(
                        stalls_lane=self.lost[lane_key] > self.patience
                    )
                outcomes[row_idx] = outcome
        return outcomes


def _post_with_retries(
    requests: dict[int, Request], transport: Transport, retry: RetryPolicy
) -> dict[int, _PostOutcome]:
    """Attempt every request before retrying any, so that their backoff delays overlap."""
    outcomes = {}
    for attempt in range(1, retry.tries + 1):
        failed = {}
        for row_idx, request in requests.items():
            if attempt > 1:
                backoff = retry.pause_seconds * 2 ** (attempt - 2)
                time.sleep(
                    min(
                        max(outcomes[row_idx].posted_at + backoff - time.time(), 0),
                        backoff,
                    )
                )
            outcomes[row_idx] = _PostOutcome(
                attempt, response := transport.post(request), time.time()
            )
            if response.status != 200:
                reason = response.error or f"status {response.status}"
                _log.info(
                    "try %d of request %s failed: %s",
                    attempt,
                    request.headers[IDEMPOTENCY_KEY_HEADER],
                    reason,
                )
                failed[row_idx] = request._replace(try_no=attempt + 1)
        if not (requests := failed):
            break
    return outcomes


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    free_slots = _MAX_BUFFERED_REQUESTS
    buffered_bytes = 0
    for batch in batches:
        while len(batch):
            max_rows = min(
                free_slots,
                math.ceil(
                    (_MAX_BUFFERED_BYTES - buffered_bytes) * len(batch) / batch.nbytes
                ),
            )
            chunk, batch = batch[:max_rows], batch[max_rows:]
            buffer = [*buffer, chunk]
            free_slots = free_slots - len(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            if not free_slots or buffered_bytes >= _MAX_BUFFERED_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
                free_slots = _MAX_BUFFERED_REQUESTS
                buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_requests(batch: pa.RecordBatch) -> dict[int, Request]:
    contexts = (
        batch["context"].to_pylist()
        if "context" in batch.schema.names
        else [None] * len(batch)
    )
    columns = [
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("dest", "request_key", "body")
    ]
    return {
        row_idx: Request(
            url,
            {"Content-Type": "application/json", IDEMPOTENCY_KEY_HEADER: key},
            body,
            1,
            context,
        )
        for row_idx, (url, key, body, context) in enumerate(zip(*columns, contexts))
    }


def _build_receipts(
    batch: pa.RecordBatch, outcomes: dict[int, _PostOutcome]
) -> pa.RecordBatch:
    responses = [outcome.reply for outcome in outcomes.values()]
    recorded = [response.recorded for response in responses]
    outcome_columns = {
        "tries": pa.array([outcome.tries for outcome in outcomes.values()], pa.int32()),
        "last_status": pa.array(
            [response.status for response in responses], pa.int32()
        ),
        "error": pa.array([response.error for response in responses], pa.string()),
        "posted_at": pa.array(
            [int(outcome.posted_at * 1e6) for outcome in outcomes.values()],
            pa.timestamp("us"),
        ),
        "recorded_url": pa.array(
            [request and request.url for request in recorded], pa.string()
        ),
        "recorded_headers": pa.array(
            [request and request.headers for request in recorded],
            pa.map_(pa.string(), pa.string()),
        ),
        "recorded_body": pa.array(
            [request and request.body for request in recorded], pa.string()
        ),
        "stalls_lane": pa.array(
            [outcome.stalls_lane for outcome in outcomes.values()], pa.bool_()
        ),
    }
    posted = batch.take(pa.array(list(outcomes), pa.int64()))
    return pa.RecordBatch.from_arrays(
        [*posted.columns, *outcome_columns.values()],
        [*batch.schema.names, *outcome_columns],
    )
