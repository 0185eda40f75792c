"""Brute-force reference implementations of every job: plain per-event loops that share no code with the library."""

from tests.model import (
    capture,
    conversions,
    decoding,
    forwarding,
    logs,
    replicas,
    rules,
)

_QUERIES = {
    name: function
    for module in (conversions, decoding, forwarding, logs, replicas, rules)
    for name, function in vars(module).items()
    if not name.startswith("_")
}


def has_query(name):
    return name in _QUERIES


def compute_expected_rows(name, data_dir):
    return list(_QUERIES[name](capture.load(data_dir)))
