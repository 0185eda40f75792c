"""Helpers for comparing a DataFrame with expected rows."""

from collections import Counter


def collect_rows(df):
    """Collect a DataFrame's rows as tuples of plain Python values."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(df, expected):
    """Assert that the rows match, including duplicates and ignoring order. Doubles must match bit for bit."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def _normalize_value(value):
    return repr(value) if isinstance(value, float | list | dict) else value
