"""Tests for routing rules applied to row changes and plain tables."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtide.config import ConfigError, parse_config, parse_rules
from rowtide.jobs.configs import load_fleet_rules
from rowtide.jobs.routing import route_changes
from rowtide.operators.rule_sets import FixedRules
from rowtide.operators.rules import route
from rowtide.operators.table_rules import route_table
from rowtide.sources.tables import SCHEMAS, read_table
from tests import awkward
from tests.compare import assert_same_rows, collect_rows
from tests.model import cells
from tests.model.cells import Cell
from tests.model.rules import condition, combine_conditions
from tests.samples import build_change, changes_of, create_df

# Conditions evaluated against the row (10, "10", NULL, NULL).
TRUE_COMPARISONS = [
    *(
        "10 = 10",
        "10 >= 9",
        "10 >= 10",
        "10 > 9",
        "9 <= 10",
        "10 <= 10",
        "9 < 10",
        "9 != 10",
    ),
    *('9 = "9"', '"9" = 9', '9 >= "9"', '"9" >= 9', '7 = "07"'),
    *(
        "$$0 = 10",
        "10 = $$0",
        "$$0 = $$0",
        "$$0 = $$1",
        '$$0 < "9"',
        "$$1 > 9.5",
        f"$$0 < {2**64}",
    ),
    *('$$2 = ""', "$$2 = 0", "$$2 = $$3", "$$2 < $$3", "$$0 <= $$2", "$$0 != $$2"),
]
FALSE_COMPARISONS = [
    *(
        "10 = 11",
        "10 >= 11",
        "10 > 10",
        "10 > 11",
        "11 <= 10",
        "10 < 10",
        "11 < 10",
        "9 != 9",
    ),
    *('9 = "99"', '"9" = 99', '9 >= "99"', '"9" >= 99', '"8" < 70'),
    *("$$0 != $$1", "$$2 >= $$3", "$$0 > $$2", "$$2 != $$3", f"$$0 < {-(2**64)}"),
]
TRUTH_TABLE = [
    *(
        (condition(text), text in TRUE_COMPARISONS)
        for text in TRUE_COMPARISONS + FALSE_COMPARISONS
    ),
    (combine_conditions("10 = 10", "or", "10 = 11"), True),
    (combine_conditions("10 = 10", "and", "10 = 11"), False),
]


def test_conditions_match_truth_table_for_changes_and_plain_tables(spark):
    rules = parse_rules([{"where": predicate} for predicate, _ in TRUTH_TABLE])
    row = [10, "10", None, None]
    expected = [
        (rule_idx,)
        for rule_idx, (_, should_match) in enumerate(TRUTH_TABLE)
        if should_match
    ]
    assert_same_rows(
        route(changes_of(spark, build_change(4, new=row)), FixedRules(rules)).select(
            "rule_idx"
        ),
        expected,
    )
    df = create_df(spark, [row], "a int, b string, c string, d int")
    assert_same_rows(
        route_table(df, "app", "people", rules).select("rule_idx"), expected
    )


def test_compiled_rules_match_interpreted_rules(spark, awkward_dir, monkeypatch):
    rng = awkward.RandomGenerator(2)
    changes_df = read_table(spark, awkward_dir, "row_changes")
    rule_specs = [
        {
            "columns": rng.choices(range(9), k=n % 2),
            "where": awkward.generate_expression(rng, 10, 2),
        }
        for n in range(12)
    ]
    rules = FixedRules(parse_rules([*rule_specs, {"table": "ledger"}]))
    compiled_df = route(changes_df, rules)
    monkeypatch.setattr("rowtide.operators.compiled_rules.MAX_RULES", 0)
    assert_same_rows(compiled_df, collect_rows(route(changes_df, rules)))


def test_evaluates_deeply_nested_conditions(spark):
    predicate = condition("$$0 = 0")
    for n in range(1, 1500):
        predicate = (
            combine_conditions(predicate, "or", f"$$0 = {n}")
            if n % 2
            else combine_conditions(f"$$0 != {n - 3}", "and", predicate)
        )
    config = parse_config(json.dumps({"filter": {"filters": [{"where": predicate}]}}))
    changes_df = changes_of(
        spark, *(build_change(n, new=[n]) for n in (0, 1, 2, 701, 1497, 1499))
    )
    assert_same_rows(
        route(changes_df, FixedRules(config.rules)).select("start_pos"),
        [(0,), (1497,), (1499,)],
    )


def test_skipped_rules_are_reported_without_affecting_other_rules(spark, folder):
    rules = parse_rules(
        [
            {"columns": [1, 0, 1]},
            {"columns": [2]},
            {"where": combine_conditions("1 = 1", "or", "$$2 = 1")},
            {},
        ]
    )
    result = route_changes(
        changes_of(spark, build_change(4, [1, "a"], [1, "b"])),
        FixedRules(rules),
        folder,
    )
    assert_same_rows(
        result.matches.select("rule_idx", "cells"),
        [(0, '["b","1","b"]'), (3, '["1","b"]')],
    )
    assert_same_rows(result.skipped.select("rule_idx", "start_pos"), [(1, 4), (2, 4)])


def test_invalid_configs_are_reported_with_reason_and_excluded_from_routing(
    spark, folder, caplog
):
    config_rows = [
        (1, 1, "{"),
        (2, 1, '{"filter": {"filters": [{}, {"columns": [-1]}]}}'),
        (3, 1, "{}"),
    ]
    fleet_rules = load_fleet_rules(
        create_df(spark, config_rows, SCHEMAS["forward_configs"]), folder
    )
    reasons = dict(collect_rows(fleet_rules.checked.select("config_id", "reason")))
    assert (
        reasons[1].startswith("not JSON")
        and reasons[2].startswith("rule 1")
        and reasons[3] is None
    )
    assert "2 invalid configurations" in caplog.text
    assert_same_rows(
        route(changes_of(spark, build_change(4, new=[1])), fleet_rules).select(
            "config_id"
        ),
        [(3,)],
    )


def test_config_tolerates_out_of_range_numbers_and_lone_surrogates(spark, folder):
    rules_json = '{"where": {"left": "$$0", "op": "<", "right": 1e999}}, {"columns": [99999999999]}, {"table": "\\ud800"}'
    config_json = (
        f'{{"mysql": {{"port": 99999999999}}, "filter": {{"filters": [{rules_json}]}}}}'
    )
    fleet_rules = load_fleet_rules(
        create_df(spark, [(1, 1, config_json)], SCHEMAS["forward_configs"]), folder
    )
    routed_df = route(changes_of(spark, build_change(4, new=[1])), fleet_rules)
    assert_same_rows(routed_df.select("rule_idx", "skipped"), [(0, False), (1, True)])


def test_plain_table_rows_are_filtered_and_serialized_like_binlog_rows(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 5)
    column_samples = {
        "`a b` int": [(10, Cell(8, i=10)), (-1, Cell(8, i=-1))],
        "`c.d` string": [
            (text, Cell(15, s=text)) for text in ("10", "", "paid", "nan")
        ],
        "e float": [(0.5, Cell(5, d=0.5)), (10.0, Cell(5, d=10.0))],
        "f decimal(20,9)": [
            (Decimal(text), Cell(246, s=text))
            for text in ("10.000000000", "-0.000000001")
        ],
        "g decimal(2,2)": [
            (Decimal(text), Cell(246, s=text)) for text in ("0.00", "-0.50")
        ],
        "h decimal(3,0)": [
            (Decimal(text), Cell(246, s=text)) for text in ("0", "-120")
        ],
        "i date": [(date(1969, 12, 31), Cell(10, i=-86_400_000_000))],
        "j timestamp_ntz": [
            (timestamp, Cell(18, i=cells.datetime_to_micros(timestamp)))
        ],
        "k timestamp": [
            (
                timestamp.replace(tzinfo=UTC),
                Cell(17, i=cells.datetime_to_micros(timestamp)),
            )
        ],
        "l interval day to second": [(timedelta(hours=-30), Cell(19, i=-108 * 10**9))],
        "m binary": [(b"10", Cell(252, b=b"10")), (b"\xff", Cell(252, b=b"\xff"))],
        "n boolean": [(True, Cell(8, i=1))],
        "o array<int>": [([1, 2], Cell(15, s="[1,2]"))],
    }
    rng = awkward.RandomGenerator(3)
    rows = [
        [
            rng.pick(*values, (None, Cell(8, is_null=True)))
            for values in column_samples.values()
        ]
        for _ in range(60)
    ]
    rule_specs = [
        {},
        *(
            {
                "columns": [0],
                "where": awkward.generate_expression(rng, len(column_samples), 1),
            }
            for _ in range(14)
        ),
    ]
    df = create_df(
        spark, [[value for value, _ in row] for row in rows], ", ".join(column_samples)
    )
    expected = []
    for image in ([cell for _, cell in row] for row in rows):
        for rule_idx, rule_spec in enumerate(rule_specs):
            if cells.holds(rule_spec.get("where"), image):
                formatted_values = [
                    cells.text(cell) for cell in (image[:1] if rule_spec else image)
                ]
                expected.append(
                    (
                        rule_idx,
                        cells.dumps(
                            {
                                "database": "d'b",
                                "table": "t",
                                "columns": formatted_values,
                            }
                        ),
                    )
                )
    assert_same_rows(
        route_table(df, "d'b", "t", parse_rules(rule_specs)).select(
            "rule_idx", "record"
        ),
        expected,
    )


def test_out_of_range_ordinal_raises_only_when_rule_targets_table(spark):
    rules = parse_rules([{"table": "numbers", "columns": [1]}])
    with pytest.raises(ConfigError, match="no column 1"):
        route_table(spark.range(3), "app", "numbers", rules)
    assert route_table(spark.range(3), "app", "other", rules).count() == 0
