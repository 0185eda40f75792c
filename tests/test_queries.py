"""Tests that compare each named query with the brute-force reference model and its SQL equivalent, if any."""

import inspect
from importlib.resources import files

import duckdb
import pytest

from rowtide.operators import events, lookups, ordered
from rowtide.plans import cells, decoding, forwarding, logs, replicas, rules, sql
from tests import model
from tests.compare import assert_same_rows

QUERIES = {
    name: function
    for module in (logs, decoding, cells, rules, forwarding, replicas)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and model.has_query(name)
}
QUERIES_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
)
# One query for each use of hot-group splitting and lookup joins.
SKEW_SENSITIVE_QUERIES = [
    *(
        "forward_from_tail",
        "transactions",
        "schema_drift",
        "row_history",
        "image_continuity",
        "row_lineage",
    ),
    *(
        "purchases_with_account",
        "table_as_of",
        "rules_union_all",
        "unrouted_changes",
        "named_records",
    ),
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_model_on_edge_cases(spark, awkward_dir, name):
    expected = model.compute_expected_rows(name, awkward_dir)
    assert expected
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_group_splitting_and_salted_lookups_preserve_results(
    spark, configure, awkward_dir, name
):
    groups_by_file = name in SKEW_SENSITIVE_QUERIES[:3]
    configure({ordered.HOT_GROUP_ROWS_CONF: 125 if groups_by_file else 12})
    configure({events.FILE_BUCKET_BYTES_CONF: 700, lookups.BROADCAST_BYTES_CONF: 0})
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        model.compute_expected_rows(name, awkward_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_equivalent(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    statement = sql.statement(name)
    with duckdb.connect() as connection:
        for table in (
            "binlog_events",
            "row_changes",
            "log_listings",
            "post_attempts",
            "account_dump",
            "orders",
        ):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result_df = QUERIES[name](spark, data_dir)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
