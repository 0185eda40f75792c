"""Parse and validate a forwarder's JSON configuration: source, destination, row filters and column projections.

``SAMPLE_CONFIG`` shows the keys, all of which are optional. The whole configuration is validated before any row is
read, and an invalid one is rejected: it never falls back to "no rules", which would forward everything.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from rowtide.functions.comparisons import (
    OUTCOMES_BY_OPERATOR,
    EQUAL,
    GREATER,
    LESS,
    OUTCOMES,
)
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_DEST = "http://localhost:8888/feed.data"
SAMPLE_CONFIG = {
    "mysql": {"user": "root", "pass": "", "host": "127.0.0.1", "port": 3306},
    "dest": DEFAULT_DEST,
    "filter": {
        "filters": [
            {
                "database": "shop",
                "table": "orders",
                "columns": [0, 3],
                "where": {"left": "$$2", "op": "=", "right": "F"},
            }
        ]
    },
}
LOGICAL_OPERATORS = ("and", "or")
# Terminal jump targets that end a condition's evaluation. Any other target is the index of the next step.
MATCH, NO_MATCH = -1, -2

_LONG_RANGE = range(-(2**63), 2**63)
MAX_ORDINAL = 2**31 - 1


class ConfigError(ValueError):
    """Raised for an invalid configuration. ``verdict`` is ``bad_json`` or ``bad_rule``."""

    def __init__(self, verdict: str, reason: str):
        super().__init__(reason)
        self.verdict = verdict


@dataclass(frozen=True)
class Comparison:
    """A predicate comparing ``constant`` or column ``left`` with column ``right``; true for any of ``outcomes``.

    If the result doesn't depend on the row, both ``constant`` and ``left`` are None.
    """

    outcomes: frozenset[int]
    right: int | str | None = None
    left: int | str | None = None
    constant: str | int | float | None = None
    for_equality: bool = False


@dataclass(frozen=True)
class Step:
    """A comparison in a condition, with its jump targets for true and false."""

    comparison: Comparison
    if_true: int
    if_false: int


@dataclass(frozen=True)
class Rule:
    """Filters rows by table and condition, and selects columns by ordinal or name. An empty field matches everything.

    ``where`` is the condition as written. ``steps`` is the same condition flattened, so that any rule
    fits in one Spark row: evaluation starts at the last step and only jumps to lower indexes.
    """

    database: str = ""
    table: str = ""
    columns: tuple[int | str, ...] = ()
    where: dict | None = None
    steps: tuple[Step, ...] = ()

    @property
    def tested(self) -> list[int | str]:
        """The distinct columns referenced by the condition, in order of appearance."""
        operands = (
            operand
            for step in self.steps[::-1]
            for operand in (step.comparison.left, step.comparison.right)
        )
        return [operand for operand in dict.fromkeys(operands) if operand is not None]

    @cached_property
    def names(self) -> list[str]:
        """The columns that the rule references by name."""
        return sorted(
            {
                column
                for column in (*self.columns, *self.tested)
                if isinstance(column, str)
            }
        )

    @property
    def last_ordinal(self) -> int:
        """The highest ordinal that the rule references, or -1. The rule skips rows with too few columns."""
        return max({*self.columns, *self.tested}.difference(self.names), default=-1)


@dataclass(frozen=True)
class Config:
    """A validated configuration with defaults applied. The password is type-checked but never stored."""

    db_user: str = "root"
    db_host: str = "127.0.0.1"
    db_port: int = 3306
    dest: str = DEFAULT_DEST
    rules: tuple[Rule, ...] = ()


def parse_config(text: str | None, allow_names: bool = False) -> Config:
    """Parse a configuration, or raise ``ConfigError``. JSON type errors are reported before invalid rules.

    With ``allow_names``, a string in ``columns`` is treated as a column name, as is a non-numeric X in an
    operand ``$$X``.
    """
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise ConfigError("bad_json", f"not JSON: {error}") from None
    _require_type(document, dict, "the configuration")
    mysql_config = _get_field(document, "mysql", dict) or {}
    _get_field(mysql_config, "pass", str)
    settings = {
        "db_user": _get_field(mysql_config, "user", str),
        "db_host": _get_field(mysql_config, "host", str),
        "db_port": _get_field(mysql_config, "port", int),
        "dest": _get_field(document, "dest", str),
    }
    rules = parse_rules(
        _get_field(_get_field(document, "filter", dict) or {}, "filters", list) or [],
        allow_names,
    )
    return Config(
        **{name: value for name, value in settings.items() if value is not None},
        rules=rules,
    )


def parse_rules(entries: list[dict], allow_names: bool = False) -> tuple[Rule, ...]:
    """Parse the ``filters`` list of a configuration, or raise ``ConfigError``."""
    rules = []
    for index, (database, table, columns, where) in enumerate(
        [_parse_rule_fields(entry, allow_names) for entry in entries]
    ):
        try:
            rules.append(
                Rule(
                    database,
                    table,
                    tuple(map(_picked, columns)),
                    where,
                    _steps(where, allow_names),
                )
            )
        except ValueError as error:
            raise ConfigError("bad_rule", f"rule {index}: {error}") from None
    return tuple(rules)


def parse_comparison(expression: dict, allow_names: bool = False) -> Comparison:
    """Parse a single ``{"left", "op", "right"}`` comparison, or raise ``ValueError``."""
    op, left, right = (expression.get(key) for key in ("op", "left", "right"))
    if op not in OUTCOMES_BY_OPERATOR:
        raise ValueError(f"unknown operator {op!r}")
    outcomes, left_column, right_column = (
        OUTCOMES_BY_OPERATOR[op],
        _parse_column_ref(left, allow_names),
        _parse_column_ref(right, allow_names),
    )
    if left_column is None and right_column is None:
        return _constant_comparison(
            _order(left, _coerce_to_type_of(left, right)) in outcomes
        )
    if left_column is not None and right_column is not None:
        return Comparison(
            outcomes, right_column, left=left_column, for_equality=op in ("=", "!=")
        )

    constant, column = left, right_column
    if column is None:
        constant, column = right, left_column
        outcomes = frozenset(
            {LESS: GREATER, GREATER: LESS}.get(outcome, outcome) for outcome in outcomes
        )
    if type(constant) is int and constant not in _LONG_RANGE:
        return _constant_comparison(_order(constant, 0) in outcomes, column)
    return Comparison(outcomes, column, constant=_validate_unicode(constant))


def _steps(where: dict | None, allow_names: bool) -> tuple[Step, ...]:
    """Flatten a condition into short-circuit steps, right to left. A None target refers to the last emitted step."""
    steps = []
    stack = [(where, MATCH, NO_MATCH)] if where else []
    while stack:
        expression, *targets = stack.pop()
        if_true, if_false = (
            len(steps) - 1 if target is None else target for target in targets
        )
        if not isinstance(expression, dict):
            raise ValueError("both sides of and / or must be expressions")
        if expression.get("op") in LOGICAL_OPERATORS:
            left_targets = (
                (None, if_false) if expression["op"] == "and" else (if_true, None)
            )
            stack += [
                (expression.get("left"), *left_targets),
                (expression.get("right"), if_true, if_false),
            ]
        else:
            steps.append(
                Step(parse_comparison(expression, allow_names), if_true, if_false)
            )
    return tuple(steps)


def _parse_rule_fields(
    entry: Any, allow_names: bool
) -> tuple[str, str, list[int | str], dict | None]:
    _require_type(entry, dict, "a rule")
    raw_columns = _get_field(entry, "columns", list) or []
    columns = [
        (
            column
            if allow_names and type(column) is str
            else _require_type(column, int, "an ordinal")
        )
        for column in raw_columns
    ]
    where = _get_field(entry, "where", dict) or {}
    queue = [where]
    for expression in queue:
        if _get_field(expression, "op", str) in LOGICAL_OPERATORS:
            queue += [
                child
                for child in (expression.get("left"), expression.get("right"))
                if isinstance(child, dict)
            ]
    database, table = (
        _get_field(entry, key, str) or "" for key in ("database", "table")
    )
    return database, table, columns, where if where.get("op") else None


def _picked(column: int | str) -> int | str:
    if isinstance(column, str):
        return _validate_unicode(column)
    if column < 0:
        raise ValueError("columns holds a negative ordinal")
    return min(column, MAX_ORDINAL)


def _parse_column_ref(operand: Any, allow_names: bool) -> int | str | None:
    """Return the column ordinal or name that an operand references, or None for a constant."""
    if type(operand) not in (str, int, float):
        raise ValueError("an operand must be a number or a string")
    if not (isinstance(operand, str) and operand.startswith("$$")):
        return None
    if re.fullmatch("[0-9]+", operand[2:]):
        return _picked(int(operand[2:]))
    if not (allow_names and operand[2:]):
        raise ValueError(f"{operand!r} names no column")
    return _picked(operand[2:])


def _coerce_to_type_of(left: str | int | float, right: str | int | float) -> str | int:
    if isinstance(left, float) or isinstance(right, float):
        raise ValueError("a fraction can only be compared with a column")
    if isinstance(left, int) and not re.fullmatch("[+-]?[0-9]+", str(right)):
        raise ValueError(f"{right!r} is compared with an integer but is none")
    return type(left)(right)


def _order(left: Any, right: Any) -> int:
    return LESS if left < right else EQUAL if left == right else GREATER


def _constant_comparison(result: bool, column: int | None = None) -> Comparison:
    return Comparison(frozenset(OUTCOMES if result else ()), column)


def _get_field(obj: dict, key: str, expected_type: type) -> Any:
    return (
        None
        if obj.get(key) is None
        else _validate_unicode(_require_type(obj[key], expected_type, repr(key)))
    )


def _require_type(value: Any, expected_type: type, label: str) -> Any:
    if type(value) is not expected_type:
        type_name = {
            dict: "an object",
            list: "an array",
            str: "a string",
            int: "an integer",
        }[expected_type]
        raise ConfigError("bad_json", f"{label} must be {type_name}")
    return value


def _validate_unicode(value: Any) -> Any:
    """Replace lone surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return (
        re.sub(r"[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", value)
        if isinstance(value, str)
        else value
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
