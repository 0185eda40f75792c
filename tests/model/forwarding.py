"""Expected results for the queries that forward changes over HTTP or analyze delivery history."""

from datetime import datetime

from tests.model.binlog import file_no
from tests.model.capture import DEFAULT_DEST, group_by
from tests.model.cells import validate_config, dumps, matches, record, get_rules
from tests.model.logs import log_tail_position
from tests.model.rules import build_request_bodies


def forward_events(data):
    return _build_forward_requests(data, data.events)


def forward_log_files(data):
    return _build_forward_requests(data, data.archived_events)


def forward_from_tail(data):
    offsets = {
        row[0]: (file_no(row[2]), row[3])
        for row in log_tail_position(data, until=datetime(2025, 3, 10))
    }
    return _build_forward_requests(
        data,
        [
            e
            for e in data.events
            if e.source_id in offsets and e.place >= offsets[e.source_id]
        ],
    )


def forward_stream_log_files(data):
    first_seen = {}
    for event in sorted(data.landed_events, key=lambda event: event.file_id):
        if event.kind in ("insert", "update", "delete") and not event.fault:
            first_seen.setdefault(event.address, event)
    return [
        (*row[:4], first_seen[row[1:4]].file_id, *row[4:])
        for row in _build_forward_requests(data, first_seen.values())
    ]


def config_reload(data):
    history = sorted(
        data.table("config_versions"),
        key=lambda version: (version.valid_from, version.version_id),
    )
    events_by_source = group_by(
        (event for event in data.events if event.changes), lambda event: event.source_id
    )
    for row in data.table("forward_configs"):
        updates = [
            (v.valid_from, v.version_id, v.config_text)
            for v in history
            if v.config_id == row.config_id
        ]
        versions = [
            (*key, validate_config(raw)[1])
            for *key, raw in [(datetime.min, None, row.config_text), *updates]
        ]
        for event in events_by_source[row.source_id]:
            valid = [
                version
                for version in versions
                if version[0] <= event.received_at and version[2] is not None
            ]
            for _, version_id, config in valid[-1:]:
                matched = [
                    (c, rule)
                    for rule in get_rules(config) or [{}]
                    for c in event.changes
                    if matches(rule, c)
                ]
                if records := [
                    record(change, rule.get("columns") or [])
                    for change, rule in matched
                ]:
                    dest = (
                        DEFAULT_DEST if config.get("dest") is None else config["dest"]
                    )
                    yield row.config_id, *event.address, version_id, dest, dumps(
                        records
                    )


def forward_unfiltered(data):
    return [
        (*e.address, len(e.changes), _build_request_body(e.changes))
        for e in data.events
        if e.changes
    ]


def http_batches(data):
    attempts = _group_by_address(data.attempts)
    for address, changes in _group_by_address(data.changes).items():
        statuses = [attempt.http_status for attempt in attempts[address]] + [200]
        tries = min(statuses.index(200) + 1, 3)
        yield *address, _build_request_body(changes), tries, statuses[
            tries - 1
        ], statuses[tries - 1] == 200


def http_records(data):
    rows = data.table("account_dump")
    return {
        (row.source_id, row.account_id, dumps(dict(sorted(vars(row).items()))))
        for row in rows
    }


def redeliver_missing(data):
    attempts = _group_by_address(data.attempts)
    dests = {attempt.source_id: attempt.dest for attempt in data.attempts}
    undelivered = [
        change
        for change in data.changes
        if all(attempt.failed for attempt in attempts[change.address])
    ]
    for source, changes in group_by(
        undelivered, lambda change: change.source_id
    ).items():
        for seq_no, (address, batch) in enumerate(
            _group_by_address(changes).items(), start=1
        ):
            yield *address, seq_no, dests.get(
                source, DEFAULT_DEST
            ), _build_request_body(batch), len(attempts[address])


def delivery_reconcile(data):
    changes = _group_by_address(data.changes)
    attempts = _group_by_address(data.attempts)
    for address in {*changes, *attempts}:
        delivery_times = [
            attempt.posted_at for attempt in attempts[address] if not attempt.failed
        ]
        outcome = ["failed", "delivered", "repeated"][min(len(delivery_times), 2)]
        outcome = (
            "unknown_event"
            if not changes[address]
            else outcome if attempts[address] else "never_sent"
        )
        counts = len(changes[address]), len(attempts[address]), len(delivery_times)
        yield *address, *counts, outcome, min(delivery_times, default=None)


def resume_points(data):
    delivered = {attempt.address for attempt in data.attempts if not attempt.failed}
    for source, addresses in group_by(
        _group_by_address(data.changes), lambda address: address[0]
    ).items():
        undelivered = [address[1:] for address in addresses if address not in delivered]
        yield source, len(addresses), len(undelivered), *(
            undelivered[0] if undelivered else (None, None)
        )


def endpoint_outages(data):
    for dest, attempts in group_by(data.attempts, lambda attempt: attempt.dest).items():
        failure_streak = []
        for attempt in [*attempts, None]:
            if attempt and attempt.failed:
                failure_streak.append(attempt)
                continue
            if len(failure_streak) >= 5:
                outage = (
                    failure_streak[0].attempt_id,
                    failure_streak[0].posted_at,
                    failure_streak[-1].posted_at,
                )
                yield dest, *outage, len(failure_streak), len(
                    _group_by_address(failure_streak)
                ), attempt and attempt.posted_at
            failure_streak = []


def _build_forward_requests(data, events):
    for event in events:
        for config, _, body in build_request_bodies(data, event.changes):
            yield config.config_id, *event.address, config.dest, body


def _build_request_body(changes):
    return dumps([record(change) for change in changes])


def _group_by_address(rows):
    return group_by(rows, lambda row: row.address)
