"""Rules that reference columns by name. Each name resolves to its catalog ordinal, which can differ per table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    transform,
)

from rowtide.config import MAX_ORDINAL
from rowtide.functions.sql import Sql
from rowtide.operators.lookups import Lookup
from rowtide.operators.rule_sets import FleetRules, RuleSet
from rowtide.schemas import TABLE_KEY
from rowtide.workspace import materialize

_SOURCE_TABLE_KEY = ("source_id", *TABLE_KEY)


class NamedRules(RuleSet):
    """Fleet rules with column names resolved to ordinals, once for each source and table in ``changes``.

    If a rule references a column that is missing from a table's catalog, it skips every change to that table.
    """

    receiver, lane = FleetRules.receiver, FleetRules.lane

    def __init__(self, fleet: FleetRules, catalog: DataFrame, changes: DataFrame):
        ordinals = catalog.groupBy(*TABLE_KEY).agg(
            expr(
                "map_from_entries(collect_set(struct(col_name, col_idx))) AS ordinal_of"
            )
        )
        table_rules = fleet.attach(changes.select(*_SOURCE_TABLE_KEY).distinct()).where(
            "rules IS NOT NULL"
        )
        unresolved_names = "transform(filter(rule.names, name -> ordinal_of[name] IS NULL), name -> struct(rule.rule_idx, name))"
        self._fleet = fleet
        self._resolved = materialize(
            table_rules.join(ordinals, list(TABLE_KEY), "left").select(
                *(*_SOURCE_TABLE_KEY, *self.receiver),
                transform("rules", _resolved).alias("rules"),
                expr(
                    f"flatten(transform(rules, rule -> {unresolved_names})) AS unknown"
                ),
            )
        )
        self._lookup = Lookup(self._resolved.drop("unknown"), _SOURCE_TABLE_KEY)

    def unresolved(self) -> DataFrame:
        """Return each column ``name`` missing from the catalog, with its configuration, rule and table."""
        return self._resolved.selectExpr("config_id", *TABLE_KEY, "inline(unknown)")

    def followed(self, rows: DataFrame) -> DataFrame:
        return self._fleet.followed(rows)

    def in_scope(self, rows: DataFrame) -> DataFrame:
        return self._lookup.prefilter(rows)

    def attach(self, rows: DataFrame, when: Sql = "true") -> DataFrame:
        return self._lookup.join(rows, "left", when)


def _resolved(rule: Column) -> Column:
    """Return the rule with each negative reference into its ``names`` replaced by that column's ordinal."""
    ordinals = transform(
        rule["names"], lambda name: coalesce(col("ordinal_of")[name], lit(MAX_ORDINAL))
    )

    def resolve_ordinal(reference: Column) -> Column:
        return F.when(reference < 0, ordinals[-1 - reference]).otherwise(reference)

    def resolve_step(step: Column) -> Column:
        return step.withField("left", resolve_ordinal(step["left"])).withField(
            "right", resolve_ordinal(step["right"])
        )

    return (
        rule.withField("columns", transform(rule["columns"], resolve_ordinal))
        .withField("tested", transform(rule["tested"], resolve_ordinal))
        .withField("steps", transform(rule["steps"], resolve_step))
        .withField("last_ordinal", greatest(rule["last_ordinal"], array_max(ordinals)))
    )
