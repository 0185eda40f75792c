"""Tests for config parsing and validation."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.config import (
    MATCH,
    SAMPLE_CONFIG,
    Config,
    ConfigError,
    parse_config,
    parse_rules,
)
from tests.model import cells

TRUE, FALSE = ({"left": 1, "op": "=", "right": right} for right in (1, 2))
CONDITIONS = st.recursive(
    st.sampled_from([TRUE, FALSE]),
    lambda children: st.fixed_dictionaries(
        {"left": children, "op": st.sampled_from(["and", "or"]), "right": children}
    ),
)


def build_config_json(*rules):
    return json.dumps({"filter": {"filters": rules}})


def where(left, op, right):
    return {"where": {"left": left, "op": op, "right": right}}


def verdict(text):
    with pytest.raises(ConfigError) as exc_info:
        parse_config(text)
    assert str(exc_info.value)
    return exc_info.value.verdict


def follow(steps):
    index = len(steps) - 1
    while index >= 0:
        index = (
            steps[index].if_true
            if steps[index].comparison.outcomes
            else steps[index].if_false
        )
    return index == MATCH


@pytest.mark.parametrize(
    "text",
    ["{}", '{"mysql": null, "dest": null, "filter": {"filters": null}, "Dest": 1}'],
)
def test_missing_null_and_unknown_keys_keep_defaults(text):
    assert parse_config(text) == Config(
        "root", "127.0.0.1", 3306, "http://localhost:8888/feed.data", ()
    )


def test_sample_config_is_valid():
    [rule] = parse_config(json.dumps(SAMPLE_CONFIG)).rules
    assert (rule.table, rule.columns, rule.tested, rule.last_ordinal) == (
        "orders",
        (0, 3),
        [2],
        3,
    )


def test_password_is_not_stored():
    # Dummy password, not a real credential.
    assert "sesame" not in repr(parse_config('{"mysql": {"pass": "sesame"}}'))


@pytest.mark.parametrize(
    "text",
    [
        *(
            None,
            "",
            "null",
            "[]",
            "{} {}",
            '{"dest": "x"',
            '{"x": NaN}',
            '{"dest": 1}',
            '{"filter": []}',
        ),
        *(
            '{"mysql": {"port": "3306"}}',
            '{"mysql": {"port": 3306.0}}',
            '{"mysql": {"port": true}}',
        ),
        *(
            build_config_json(None),
            build_config_json({"columns": "0"}),
            build_config_json({"columns": [None]}),
            build_config_json({"where": 1}),
        ),
        build_config_json(where(1, 1, 1)),
        build_config_json({"columns": [-1]}, {"table": 5}),
    ],
)
def test_malformed_config_is_rejected_as_bad_json(text):
    assert verdict(text) == "bad_json"


@pytest.mark.parametrize(
    "rule",
    [
        {"columns": [0, -1]},
        *(
            where("$$0", "like", "a"),
            where(TRUE, "AND", TRUE),
            where(TRUE, "or", "$$0"),
            where(TRUE, "and", {}),
        ),
        *(where("$$0", "=", None), where("$$0", "=", True), where(TRUE, "=", 1)),
        *(
            where("$$", "=", 1),
            where("$$-1", "=", 1),
            where(1, "=", "$$１"),
            where("$$1\n", "=", 1),
        ),
        *(
            where(1.5, "=", 1),
            where("1", "=", 1.0),
            where(3, "=", "three"),
            where(3, "=", " 3"),
        ),
    ],
)
def test_invalid_rule_is_rejected_as_bad_rule(rule):
    assert verdict(build_config_json({}, rule)) == "bad_rule"


def test_empty_top_level_op_disables_condition():
    [rule] = parse_rules([where("$$9", "", [])])
    assert (rule.steps, rule.last_ordinal) == ((), -1)


@given(CONDITIONS)
def test_flattened_steps_are_equivalent_to_nested_condition(condition):
    [rule] = parse_rules([{"where": condition}])
    assert follow(rule.steps) == cells.holds(condition, [])
