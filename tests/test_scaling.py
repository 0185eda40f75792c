"""Tests for partitioning and skew-handling operators, and for the physical plans of the main queries."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rowtide.operators import events, graphs, images, lookups, offsets, ordered
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import SkewStats, OrderedGroups
from rowtide.plans import decoding, logs, replicas, rules
from rowtide.schemas import EVENT_KEY_SCHEMA, IMAGE_TYPE
from rowtide.sources import log_files
from rowtide.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, collect_rows
from tests.model.capture import group_by
from tests.samples import create_df


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("splitting", ["none", "hot", "too many hot", "all"])
def test_scan_results_are_independent_of_group_splitting(
    spark, configure, monkeypatch, splitting
):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaaabbc"), n, rng.choice([None] * 9 + [n]), rng.randrange(3))
        for n in range(-200, 200)
    ]
    expected = []
    for key, group_rows in group_by(rows, lambda row: row[0]).items():
        _, sort_keys, values, steps = zip(*group_rows)
        previous_values = accumulate(
            [None, *values], lambda acc, value: acc if value is None else value
        )
        expected += zip(
            [key] * len(sort_keys),
            sort_keys,
            previous_values,
            [*values[1:], None],
            accumulate(steps),
        )

    schema = "key string, turn int, value int, step int"
    grouping_args = ["key"], ["turn"], ["turn DIV 50", "turn DIV 7"]
    if splitting == "all":
        groups = OrderedGroups.all_split(create_df(spark, rows, schema), *grouping_args)
    else:
        configure({ordered.HOT_GROUP_ROWS_CONF: 10_000 if splitting == "none" else 160})
        monkeypatch.setattr(
            ordered, "MAX_HOT_GROUPS", 1 if splitting == "too many hot" else 2
        )
        groups = OrderedGroups.split_if_hot(
            create_df(spark, rows * 2, schema), *grouping_args
        )
        assert (groups.whole is None, groups.split is None) == (
            splitting == "too many hot",
            splitting == "none",
        )
    result = groups.scan(
        before={"earlier": "value"}, after={"later": "value"}, totals={"total": "step"}
    )
    assert_same_rows(result.rows.drop("value", "step"), expected)


def test_file_with_few_large_events_is_hot_and_large_input_gets_many_partitions(spark):
    event_keys = [
        (source_id, "b.1", event_idx * event_size)
        for source_id, event_size in enumerate([100, 10**6])
        for event_idx in range(100)
    ]
    df = create_df(spark, event_keys, EVENT_KEY_SCHEMA)
    assert [row[0] for row in collect_rows(events.EventLog.of(df).census.hot)] == [1]
    assert ", 2000)" in get_executed_plan(SkewStats(10**9).partition(df, "source_id"))


def test_skewed_group_is_detected_and_split_across_partitions(spark, configure):
    if spark.sparkContext.defaultParallelism < 4:
        pytest.skip("a third is no more than one core's share")
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 30) AS key", "id AS turn"
    )
    assert collect_rows(SkewStats.of(df.groupBy("key").count()).hot) == [(-1, 30_000)]
    groups = OrderedGroups.split_if_hot(df, ["key"], ["turn"], ["turn DIV 500"]).scan(
        totals={"number": "1"}
    )
    partition_stats_df = groups.rows.groupBy(spark_partition_id()).agg(
        count("*"), F.max("number")
    )
    _, counts, max_row_numbers = zip(*collect_rows(partition_stats_df))
    assert max(max_row_numbers) == 30_000 and max(counts) < 20_000


@pytest.mark.parametrize("key", ["id DIV 10", "if(id < 140000, -1, id DIV 10)"])
def test_row_image_partitions_stay_small_at_low_parallelism(spark, monkeypatch, key):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(300_000).selectExpr(
        f"{key} AS key", "id AS turn", f"CAST(NULL AS {IMAGE_TYPE}) AS image"
    )
    groups = OrderedGroups.split_if_hot(df, ["key"], ["turn"], ["turn DIV 500"])
    _, counts = zip(*collect_rows(groups.rows.groupBy(spark_partition_id()).count()))
    assert sum(counts) == 300_000 and max(counts) < 70_000


@pytest.mark.parametrize("limit", [0, 1000])
def test_lookup_is_broadcast_only_within_size_threshold(spark, configure, limit):
    configure(
        {
            lookups.BROADCAST_BYTES_CONF: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS start_pos")
    joined_df = Lookup(
        create_df(spark, [(1, "a"), (1, "b")], "key bigint, name string"), ["key"]
    ).join(df, "left")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (limit > 0)
    assert_same_rows(
        joined_df,
        [
            (n % 2, n, name)
            for n in range(100)
            for name in (["a", "b"] if n % 2 else [None])
        ],
    )


def test_long_paths_resolve_to_terminal_nodes(spark):
    links = [
        (node, node + 1 if node not in (99, 100, 102) else None, -node)
        for node in range(103)
    ]
    terminal_nodes = [99] * 100 + [100, 102, 102]
    resolved_df = graphs.resolve_paths(
        create_df(spark, links, "node int, next int, value int")
    )
    assert_same_rows(
        resolved_df,
        [
            (node, -node, -terminal, terminal - node)
            for node, terminal in enumerate(terminal_nodes)
        ],
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(39)] + [
        (40, node) for node in range(40, 60)
    ]
    labelled_df = graphs.with_connected_components(
        spark.range(61).toDF("node"), create_df(spark, edges, "a bigint, b bigint")
    )
    components = group_by(
        collect_rows(labelled_df.select("node", "component")), lambda row: row[1]
    ).values()
    actual = sorted(sorted(node for node, _ in members) for members in components)
    assert actual == [[*range(40)], [*range(40, 60)], [60]]


def test_log_seek_handles_overlapping_multi_page_requests(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(offsets, "PAGE_BYTES", 200)
    monkeypatch.setattr(offsets, "PAGES_PER_RUN", 7)
    monkeypatch.setattr(offsets, "REQUESTS_PER_SALT", 1)
    assert_same_rows(
        logs.log_seek(spark, awkward_dir),
        model.compute_expected_rows("log_seek", awkward_dir),
    )


def test_decoding_uses_one_scan_one_shuffle_and_one_python_pass(spark, awkward_dir):
    plan = get_executed_plan(decoding.row_updates(spark, awkward_dir))
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "ArrowEvalPython")
    ] == [1, 1, 1]


def test_raw_files_are_decoded_without_a_shuffle(spark, awkward_dir):
    log = log_files.build_event_log(read_table(spark, awkward_dir, "binlog_files"))
    assert "Exchange" not in get_executed_plan(log.changes_and_faults())


@pytest.mark.parametrize(
    "settings", [{log_files.CHUNK_BYTES_CONF: 50}, {ordered.HOT_GROUP_ROWS_CONF: 100}]
)
def test_chunking_hot_file_splitting_and_slicing_preserve_results(
    spark, configure, awkward_dir, monkeypatch, settings
):
    configure(settings)
    monkeypatch.setattr(images, "SLICE_CELLS", 40)
    assert_same_rows(
        decoding.row_inserts(spark, awkward_dir),
        model.compute_expected_rows("row_inserts", awkward_dir),
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_file_set_uses_predicate_pushdown_when_small_and_join_when_large(
    spark, configure, folder, monkeypatch, limit
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    monkeypatch.setattr(lookups, "MAX_NAMED_FILES", limit)
    rows = [(1, "a'.1"), (2, "b.1"), (1, "b.1"), (2, "c.1")]
    schema = "source_id bigint, log_file string"
    create_df(spark, rows, schema).write.parquet(folder)
    filtered_df = lookups.FileSet(create_df(spark, rows[:2], schema)).restrict(
        spark.read.parquet(folder)
    )
    assert ("In(log_file" in get_executed_plan(filtered_df)) == (limit == 2)
    assert_same_rows(filtered_df, rows[:2])


def test_fixed_rules_are_compiled_and_do_not_shuffle_row_images(spark, awkward_dir):
    after_shuffle, before_shuffle = get_executed_plan(
        rules.where_text(spark, awkward_dir)
    ).split("Exchange")
    assert (
        "image" not in after_shuffle
        and "columns_" not in after_shuffle
        and "steps" not in before_shuffle
    )


def test_rules_share_one_scan_with_table_filters_pushed_down(
    spark, configure, awkward_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(rules.where_text(spark, awkward_dir))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "Python" not in plan
    )
    assert "EqualTo(db_name,shop), EqualTo(table_name,purchases)" in plan


def test_plain_table_rule_is_pushed_down_to_scan(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(rules.rule_filter_table(spark, awkward_dir))
    assert (
        "EqualTo(o_orderstatus,F)" in plan
        and "Or(IsNull(o_custkey),LessThan(o_custkey,100))" in plan
    )
    assert "o_orderpriority" not in plan and "Exchange" not in plan


def test_hot_rows_prunes_nested_fields_and_ranks_before_shuffle(
    spark, configure, awkward_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(replicas.hot_rows(spark, awkward_dir))
    assert (
        "new_image:array<struct<i:bigint>>" in plan
        and "row_number(), 10, Partial" in plan
    )
