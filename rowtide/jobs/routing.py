"""Apply routing rules to parsed changes and store the matched and skipped changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.jobs.configs import load_fleet_rules
from rowtide.operators.named_rules import NamedRules
from rowtide.operators.rule_sets import RuleSet
from rowtide.operators.rules import route
from rowtide.schemas import CHANGE_KEY, TABLE_KEY
from rowtide.sinks.tables import StoredTable
from rowtide.workspace import scratch_scope


class RoutingResult(NamedTuple):
    """One row per change and rule: the ``matches`` with their projected ``cells``, and the ``skipped`` changes."""

    matches: DataFrame
    skipped: DataFrame


def route_changes(
    changes: DataFrame, rules: RuleSet, folder: str, prefer_old: bool = False
) -> RoutingResult:
    """Write the matched and skipped changes for all rules to separate partitions of a table in ``folder``."""
    routed_table = StoredTable(changes.sparkSession, folder, partition_by=["skipped"])
    columns = [*rules.receiver, *CHANGE_KEY, "rule_idx", *TABLE_KEY, "op"]
    routed_table.replace(
        route(changes, rules, prefer_old).selectExpr(
            *columns, "to_json(columns) AS cells", "skipped"
        )
    )
    stored = routed_table.read()
    return RoutingResult(
        stored.where("NOT skipped").select(*columns, "cells"),
        stored.where("skipped").select(*columns),
    )


@scratch_scope()
def route_by_name(
    changes: DataFrame, configs: DataFrame, catalog: DataFrame, folder: str
) -> RoutingResult:
    """Route changes like ``route_changes``, resolving column names in the rules against ``catalog``.

    Writes three tables under ``folder``: ``configs`` with the validation results, ``unresolved`` with the column
    names missing from a table's catalog entry, and ``routed``.
    """
    rules = NamedRules(
        load_fleet_rules(configs, folder, by_name=True), catalog, changes
    )
    StoredTable(changes.sparkSession, f"{folder}/unresolved").replace(
        rules.unresolved()
    )
    return route_changes(changes, rules, f"{folder}/routed")
