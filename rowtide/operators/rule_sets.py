"""Forwarding rule sets, represented as rows that can be joined to the changes they apply to."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    lit,
)

from rowtide import codes
from rowtide.codes import ColumnType
from rowtide.config import DEFAULT_DEST, ConfigError, Rule, Step, parse_config
from rowtide.functions.comparisons import OUTCOMES
from rowtide.functions.sql import Sql
from rowtide.operators.lookups import TABLE_BYTES_EXPR, Lookup
from rowtide.schemas import CELL_TYPE
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__, codes.__name__)

_STEP_TYPE = f"struct<number:int, left:int, right:int, constant:{CELL_TYPE}, for_equality:boolean, next:array<int>>"
# Columns referenced by name are encoded as -1, -2, ... according to their index in the rule's names.
_RULES_TYPE = (
    "array<struct<rule_idx:int, database:string, table:string, columns:array<int>, "
    f"tested:array<int>, last_ordinal:int, steps:array<{_STEP_TYPE}>, names:array<string>>>"
)
CONFIG_VALIDATION_SCHEMA = (
    "verdict string, reason string, db_user string, db_host string, db_port int, dest string, "
    f"rule_count int, rules {_RULES_TYPE}"
)

# The cell type and field that hold each kind of constant.
_CONSTANT_CELL_TYPES = {
    str: (ColumnType.VARCHAR, "s"),
    int: (ColumnType.BIGINT, "i"),
    float: (ColumnType.DOUBLE, "d"),
}

_IN_SCOPE = "rule -> (rule.database = '' OR rule.database = db_name) AND (rule.table = '' OR rule.table = table_name)"


class RuleSet(ABC):
    """Determines which rules apply to a row, and for which receiver."""

    # The columns and types that ``attach`` adds besides ``rules``, and the key within which order is preserved.
    receiver: dict[str, str]
    lane: tuple[str, ...]

    @abstractmethod
    def followed(self, df: DataFrame) -> DataFrame:
        """Keep rows from sources that have rules."""

    @abstractmethod
    def in_scope(self, df: DataFrame) -> DataFrame:
        """Drop rows outside every rule's scope, where that is cheap enough to do before a shuffle."""

    @abstractmethod
    def attach(self, df: DataFrame, when: Sql = "true") -> DataFrame:
        """Emit each row matching ``when`` once per receiver with ``rules`` for it. Other rows are kept, with nulls."""


class FixedRules(RuleSet):
    """One list of rules and one destination for all sources. Without rules, everything is forwarded unfiltered."""

    receiver = {"dest": "string"}
    lane = ("source_id",)

    def __init__(self, rules: Sequence[Rule] = (), dest: str = DEFAULT_DEST):
        self.rules = rules or [Rule()]
        self.dest = dest

    def followed(self, df: DataFrame) -> DataFrame:
        return df

    def in_scope(self, df: DataFrame) -> DataFrame:
        def matches(column: str, name: str):
            return col(column) == name if name else lit(True)

        scopes = sorted({(rule.database, rule.table) for rule in self.rules})
        return df.where(
            reduce(
                or_,
                [
                    matches("db_name", db) & matches("table_name", table)
                    for db, table in scopes
                ],
            )
        )

    def attach(self, df: DataFrame, when: Sql = "true") -> DataFrame:
        rules = F.when(
            expr(when),
            from_json(lit(json.dumps(_serialize_rules(self.rules))), _RULES_TYPE),
        )
        return _with_scoped_rules(
            df.withColumns({"dest": lit(self.dest), "rules": rules})
        )


class FleetRules(RuleSet):
    """Rules from the configs that passed validation, each subscribing to one source with its own rules."""

    receiver = {"config_id": "bigint", "dest": "string"}
    lane = ("config_id",)
    _conditions_use = ()

    def __init__(self, validated_configs: DataFrame):
        self.checked = validated_configs
        self.configs = validated_configs.where("verdict = 'ok'")
        self.rejected_count, size_bytes = validated_configs.selectExpr(
            "count_if(verdict != 'ok')", TABLE_BYTES_EXPR
        ).first()
        lookup_df = self.configs.select(
            "source_id", *self.receiver, *self._conditions_use, "rules"
        )
        self._lookup = Lookup(lookup_df, ["source_id"], size_bytes)

    def followed(self, df: DataFrame) -> DataFrame:
        return self._lookup.join(df, "left_semi")

    def in_scope(self, df: DataFrame) -> DataFrame:
        return self._lookup.prefilter(df, f"exists(rules, {_IN_SCOPE})")

    def attach(self, df: DataFrame, when: Sql = "true") -> DataFrame:
        return _with_scoped_rules(
            self._lookup.join(df, "left", f"({when}) AND exists(rules, {_IN_SCOPE})")
        )

    def attach_pooled(self, df: DataFrame) -> DataFrame:
        """Emit each row once, with the applicable ``rules`` of all receivers combined."""
        rules_by_source = self.configs.groupBy("source_id").agg(
            flatten(collect_list("rules")).alias("rules")
        )
        return _with_scoped_rules(
            Lookup(rules_by_source, ["source_id"], self._lookup.size).join(df, "left")
        )


class EditedRules(FleetRules):
    """Versioned configs, each applying to rows received from ``valid_from`` until ``valid_to`` (exclusive)."""

    receiver = {"config_id": "bigint", "version_id": "bigint", "dest": "string"}
    _conditions_use = ("valid_from", "valid_to")

    def attach(self, df: DataFrame, when: Sql = "true") -> DataFrame:
        is_effective = "(valid_from IS NULL OR received_at >= valid_from) AND (received_at >= valid_to) IS NOT TRUE"
        return (
            super()
            .attach(df, f"({when}) AND {is_effective}")
            .drop(*self._conditions_use)
        )


def validate_configs(configs: DataFrame, by_name: bool = False) -> DataFrame:
    """Replace each ``config_text`` with its ``verdict``, and either a failure ``reason`` or its settings and ``rules``."""

    def validate_batch(config_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                json.dumps(_validate_config_text(text, by_name))
                for text in config_texts.to_pylist()
            ],
            pa.string(),
        )

    validate_udf = arrow_udf(validate_batch, "string").asNondeterministic()
    validated = configs.withColumn(
        "checked", from_json(validate_udf("config_text"), CONFIG_VALIDATION_SCHEMA)
    )
    return validated.selectExpr("* EXCEPT (config_text, checked)", "checked.*")


def _with_scoped_rules(df: DataFrame) -> DataFrame:
    return df.withColumn("rules", expr(f"filter(rules, {_IN_SCOPE})"))


def _validate_config_text(text: str | None, by_name: bool) -> dict:
    try:
        config = parse_config(text, by_name)
    except ConfigError as error:
        return {"verdict": error.verdict, "reason": str(error)}
    rule_fields = {
        "rule_count": len(config.rules),
        "rules": _serialize_rules(config.rules or [Rule()]),
    }
    return {"verdict": "ok"} | vars(config) | rule_fields


def _serialize_rules(rules: Sequence[Rule]) -> list[dict]:
    return [
        {
            "rule_idx": rule_idx,
            **{
                name: getattr(rule, name)
                for name in ("database", "table", "last_ordinal", "names")
            },
            **{
                name: [
                    _encode_column_ref(rule, column) for column in getattr(rule, name)
                ]
                for name in ("columns", "tested")
            },
            "steps": [
                _serialize_step(rule, step_idx, step)
                for step_idx, step in enumerate(rule.steps)
            ][::-1],
        }
        for rule_idx, rule in enumerate(rules)
    ]


def _encode_column_ref(rule: Rule, column: int | str | None) -> int | None:
    return -1 - rule.names.index(column) if isinstance(column, str) else column


def _serialize_step(rule: Rule, step_idx: int, step: Step) -> dict:
    comparison = step.comparison
    serialized = {
        "number": step_idx,
        "left": _encode_column_ref(rule, comparison.left),
        "right": _encode_column_ref(rule, comparison.right),
        "for_equality": comparison.for_equality,
        "next": [
            step.if_true if outcome in comparison.outcomes else step.if_false
            for outcome in OUTCOMES
        ],
    }
    if comparison.constant is not None:
        type_code, field = _CONSTANT_CELL_TYPES[type(comparison.constant)]
        serialized["constant"] = {
            "type_code": type_code,
            "present": True,
            "is_null": False,
            field: comparison.constant,
        }
    return serialized
