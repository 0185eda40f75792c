"""Queries that apply forwarding rules to parsed changes and to plain tables, without sending anything."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.config import parse_config, parse_rules
from rowtide.jobs.configs import load_fleet_rules
from rowtide.jobs.routing import route_by_name, route_changes
from rowtide.operators import layouts, rules
from rowtide.operators.events import EventLog
from rowtide.operators.rule_sets import FixedRules, FleetRules
from rowtide.operators.table_rules import route_table
from rowtide.schemas import EVENT_KEY, CHANGE_KEY, TABLE_KEY
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder

FINISHED_ORDERS_CONFIG = """{"filter": {"filters": [{
    "database": "shop", "table": "orders", "columns": [0, 3, 4],
    "where": {"left": {"left": "$$2", "op": "=", "right": "F"},
              "op": "and",
              "right": {"left": "$$1", "op": "<", "right": 100}}}]}}"""


def config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's validation result and, if valid, its settings."""
    return _fleet(spark, data_dir).checked.drop("reason", "rules")


def rule_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes matched by five rules that filter only on database and table."""
    scopes = [
        {"database": "shop"},
        {"table": "accounts"},
        {"database": "Shop", "table": "purchases"},
        {"database": "", "table": ""},
        {"database": "SHOP"},
    ]
    return _get_matching_changes(spark, data_dir, scopes).select(
        *CHANGE_KEY, "rule_idx", *TABLE_KEY, "op"
    )


def where_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases with rules that compare a column's text value to a string."""
    purchase_rules = _build_purchase_rules(
        ("$$2", "=", "paid"),
        ("$$2", "!=", "new"),
        ("$$3", ">", "10"),
        ("$$8", ">=", "2025-03-10"),
        ("$$7", "<", "1"),
        ("$$6", "<=", "1.500000"),
        ("paid", "<", "$$2"),
        ("$$5", "=", ""),
    )
    return _get_matching_changes(spark, data_dir, purchase_rules).selectExpr(
        *CHANGE_KEY, "rule_idx", "tested_texts[0] AS cell_text"
    )


def where_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases with rules that compare a column of any type to a number."""
    purchase_rules = _build_purchase_rules(
        ("$$7", "=", 10),
        ("$$7", "!=", 0),
        ("$$3", ">", 3),
        ("$$4", ">=", 100),
        ("$$6", "<=", 1),
        (5, "<", "$$3"),
        ("$$8", ">", 1741564800),
        ("$$4", "<", 19.5),
        ("$$7", ">=", 9.5),
    )
    return _get_matching_changes(spark, data_dir, purchase_rules).selectExpr(
        *CHANGE_KEY, "rule_idx", "tested_texts[0] AS cell_text"
    )


def where_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases with rules that compare two columns."""
    purchase_rules = _build_purchase_rules(
        ("$$5", "=", "$$4"),
        ("$$5", "<", "$$4"),
        ("$$3", "=", "$$7"),
        ("$$7", "!=", "$$3"),
        ("$$9", ">", "$$8"),
        ("$$6", ">=", "$$3"),
        ("$$10", "<=", "$$2"),
        ("$$5", "=", "$$6"),
    )
    operands = "tested_texts[0] AS left_text", "tested_texts[1] AS right_text"
    return _get_matching_changes(spark, data_dir, purchase_rules).selectExpr(
        *CHANGE_KEY, "rule_idx", *operands
    )


def where_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases with rules that combine comparisons using AND / OR."""
    purchase_rules = _build_purchase_rules(
        (("$$2", "=", "paid"), "and", ("$$3", ">=", 2)),
        (("$$4", ">", 1000), "or", ("$$7", "=", 10)),
        (
            (("$$2", "=", "sent"), "or", ("$$2", "=", "paid")),
            "and",
            (("$$5", "<", "$$4"), "or", ("$$9", "=", "")),
        ),
        ((7, "=", "07"), "and", ("$$3", ">", 9)),
        (("8", "<", 70), "or", ("$$3", "<", 1)),
    )
    return _get_matching_changes(spark, data_dir, purchase_rules).select(
        *CHANGE_KEY, "rule_idx", "op"
    )


def project_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project columns by ordinal for three rules, preserving each rule's column order and duplicates."""
    projections = [
        {"database": "shop", "table": "purchases", "columns": [4, 0, 4, 10]},
        {"database": "shop", "table": "accounts", "columns": [7, 0]},
        {"database": "billing", "table": "ledger", "columns": []},
    ]
    rule_set = FixedRules(parse_rules(projections))
    routing = route_changes(
        _read_changes(spark, data_dir), rule_set, new_folder(spark, "routed")
    )
    return routing.matches.select(*CHANGE_KEY, "rule_idx", "cells")


def rules_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for every rule in every valid configuration."""
    fleet = _fleet(spark, data_dir)
    return route_changes(
        _read_changes(spark, data_dir), fleet, new_folder(spark, "routed")
    ).matches.drop("dest")


def rules_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for rules that reference columns by name and so do not depend on column order."""
    configs, catalog = (
        read_table(spark, data_dir, name)
        for name in ("named_configs", "column_catalog")
    )
    return route_by_name(
        _read_changes(spark, data_dir), configs, catalog, new_folder(spark, "routed")
    ).matches.drop("dest")


def event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON array body for each configuration and event."""
    bodies = rules.build_event_bodies(
        _read_changes(spark, data_dir), _fleet(spark, data_dir)
    )
    return bodies.select("config_id", *EVENT_KEY, "record_count", "body")


def event_batches_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``event_batches`` with op names and the old image of updates, for receivers that evict stale copies."""
    bodies = rules.build_event_bodies(
        _read_changes(spark, data_dir),
        _fleet(spark, data_dir),
        prefer_old=True,
        with_op=True,
    )
    return bodies.select("config_id", *EVENT_KEY, "record_count", "body")


def rule_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a rule directly to the orders table, producing the same records as it would from the table's log."""
    config = parse_config(FINISHED_ORDERS_CONFIG)
    records = route_table(
        read_table(spark, data_dir, "orders"), "shop", "orders", config.rules
    )
    return records.select("o_orderkey", "record")


def rule_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts showing which rules never match, overlap or reference missing columns."""
    return rules.dry_run(_read_changes(spark, data_dir), _fleet(spark, data_dir))


def rules_hit_by_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that filter on or project an ordinal at which a column was added, dropped or altered."""
    fleet = _fleet(spark, data_dir)
    log = EventLog.of(fleet.followed(read_table(spark, data_dir, "binlog_events")))
    return rules.find_rules_affected_by_drift(
        layouts.detect_schema_drift(log), fleet
    ).drop("dest")


def unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes per table that no forwarder would send."""
    return rules.compute_rule_coverage(
        _read_changes(spark, data_dir), _fleet(spark, data_dir)
    )


def filter_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that move a row into or out of a filtered replica."""
    return rules.find_filter_transitions(
        _read_changes(spark, data_dir), _fleet(spark, data_dir)
    ).drop("dest")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_changes")


def _fleet(spark: SparkSession, data_dir: str) -> FleetRules:
    return load_fleet_rules(
        read_table(spark, data_dir, "forward_configs"), new_folder(spark, "fleet")
    )


def _get_matching_changes(
    spark: SparkSession, data_dir: str, entries: list[dict]
) -> DataFrame:
    return rules.route(
        _read_changes(spark, data_dir), FixedRules(parse_rules(entries))
    ).where("NOT skipped")


def _build_purchase_rules(*conditions: tuple) -> list[dict]:
    return [
        {
            "database": "shop",
            "table": "purchases",
            "where": _to_config_expression(condition),
        }
        for condition in conditions
    ]


def _to_config_expression(condition: tuple) -> dict:
    """Convert a nested (left, op, right) tuple to the JSON form used in configurations."""
    left, op, right = (
        _to_config_expression(part) if isinstance(part, tuple) else part
        for part in condition
    )
    return {"left": left, "op": op, "right": right}
