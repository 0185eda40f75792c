"""Expected results for the rule evaluation queries."""

import json
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

from tests.model import cells
from tests.model.capture import DEFAULT_DEST, group_by
from tests.model.cells import (
    Cell,
    dumps,
    holds,
    in_scope,
    matches,
    record,
    has_out_of_range_ordinal,
    tested,
)
from tests.model.logs import schema_drift


def condition(text):
    """Parse a comparison such as '$$2 = "paid"' into its JSON config representation."""
    left, op, right = text.split(" ", 2)
    left, right = (
        operand if operand.startswith("$$") else json.loads(operand)
        for operand in (left, right)
    )
    return {"left": left, "op": op, "right": right}


def combine_conditions(left, op, right):
    left, right = (
        condition(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return {"left": left, "op": op, "right": right}


def config_check(data):
    for row in data.table("forward_configs"):
        status, config = cells.validate_config(row.config_text)
        settings = [None] * 5
        if status == "ok":
            overrides = (config.get("mysql") or {}) | {"dest": config.get("dest")}
            defaults = {
                "user": "root",
                "host": "127.0.0.1",
                "port": 3306,
                "dest": DEFAULT_DEST,
            }
            settings = [
                value if overrides.get(key) is None else overrides[key]
                for key, value in defaults.items()
            ]
            settings.append(len(cells.get_rules(config)))
        yield row.config_id, row.source_id, status, *settings


def rule_scope(data):
    scopes = [
        ("shop", ""),
        ("", "accounts"),
        ("Shop", "purchases"),
        ("", ""),
        ("SHOP", ""),
    ]
    rules = [{"database": database, "table": table} for database, table in scopes]
    return [
        (*c.key, rule_index, *c.names, c.op)
        for c, rule_index, _ in _match_rules(data.changes, rules)
    ]


def where_text(data):
    comparisons = ['$$2 = "paid"', '$$2 != "new"', '$$3 > "10"', '$$8 >= "2025-03-10"']
    return _evaluate_comparisons(
        data, *comparisons, '$$7 < "1"', '$$6 <= "1.500000"', '"paid" < $$2', '$$5 = ""'
    )


def where_number(data):
    comparisons = ["$$7 = 10", "$$7 != 0", "$$3 > 3", "$$4 >= 100", "$$6 <= 1"]
    return _evaluate_comparisons(
        data, *comparisons, "5 < $$3", "$$8 > 1741564800", "$$4 < 19.5", "$$7 >= 9.5"
    )


def where_columns(data):
    comparisons = ["$$5 = $$4", "$$5 < $$4", "$$3 = $$7", "$$7 != $$3"]
    return _evaluate_comparisons(
        data, *comparisons, "$$9 > $$8", "$$6 >= $$3", "$$10 <= $$2", "$$5 = $$6"
    )


def where_nested(data):
    conditions = [
        combine_conditions('$$2 = "paid"', "and", "$$3 >= 2"),
        combine_conditions("$$4 > 1000", "or", "$$7 = 10"),
        combine_conditions(
            combine_conditions('$$2 = "sent"', "or", '$$2 = "paid"'),
            "and",
            combine_conditions("$$5 < $$4", "or", '$$9 = ""'),
        ),
        combine_conditions('7 = "07"', "and", "$$3 > 9"),
        combine_conditions('"8" < 70', "or", "$$3 < 1"),
    ]
    return [
        (*c.key, rule_index, c.op)
        for c, rule_index, _ in _match_purchases(data, conditions)
    ]


def project_ordinals(data):
    projections = [
        ("shop", "purchases", [4, 0, 4, 10]),
        ("shop", "accounts", [7, 0]),
        ("billing", "ledger", []),
    ]
    rules = [
        dict(zip(("database", "table", "columns"), projection))
        for projection in projections
    ]
    for change, rule_index, rule in _match_rules(data.changes, rules):
        yield *change.key, rule_index, dumps(record(change, rule["columns"])["columns"])


def routed(data, changes):
    """Yield (config, rule index, change, record) for one event's changes, in request body order."""
    for config in data.forwarders[changes[0].source_id] if changes else []:
        for change, rule_index, rule in _match_rules(changes, config.rules or [{}]):
            yield config, rule_index, change, record(change, rule.get("columns") or [])


def build_request_bodies(data, changes):
    for routed_rows in group_by(
        routed(data, changes), lambda row: row[0].config_id
    ).values():
        yield routed_rows[0][0], len(routed_rows), dumps(
            [row[3] for row in routed_rows]
        )


def rules_union_all(data):
    for change in data.changes:
        for config, rule_index, _, payload in routed(data, [change]):
            yield config.config_id, *change.key, rule_index, *change.names, change.op, dumps(
                payload["columns"]
            )


def rules_by_name(data):
    """Apply rules with column names resolved to ordinals per table; unknown names get an out-of-range ordinal."""
    changes_by_table = group_by(
        data.changes, lambda change: (change.source_id, *change.names)
    )
    for row in data.table("named_configs"):
        for table_key in [
            key[1:] for key in changes_by_table if key[0] == row.source_id
        ]:
            ordinals = {
                column.col_name: key[2]
                for key, column in data.catalog.items()
                if key[:2] == table_key
            }
            status, config = cells.validate_config(
                _replace_names_with_ordinals(row.config_text, ordinals)
            )
            rules = (cells.get_rules(config) or [{}]) if status == "ok" else []
            for change, rule_index, rule in _match_rules(
                changes_by_table[row.source_id, *table_key], rules
            ):
                projected_values = record(change, rule.get("columns") or [])["columns"]
                yield row.config_id, *change.key, rule_index, *table_key, change.op, dumps(
                    projected_values
                )


def event_batches(data):
    for event_key, changes in group_by(
        data.changes, lambda change: change.address
    ).items():
        for config, count, body in build_request_bodies(data, changes):
            yield config.config_id, *event_key, count, body


def event_batches_before(data):
    before_image_changes = [
        replace(c, new_image=c.old_image) if c.op == "update" else c
        for c in data.changes
    ]
    for event_key, changes in group_by(
        before_image_changes, lambda change: change.address
    ).items():
        for config_id, rows in group_by(
            routed(data, changes), lambda row: row[0].config_id
        ).items():
            yield config_id, *event_key, len(rows), dumps(
                [payload | {"op": change.op} for _, _, change, payload in rows]
            )


def rules_hit_by_drift(data):
    for drift in schema_drift(data):
        source, _, _, ordinal, database, table, *_ = drift
        for config in data.forwarders[source]:
            for rule_index, rule in enumerate(config.rules or [{}]):
                usage_flags = ordinal in tested(rule.get("where")), ordinal in (
                    rule.get("columns") or [ordinal]
                )
                if any(usage_flags) and in_scope(
                    rule, SimpleNamespace(db_name=database, table_name=table)
                ):
                    yield config.config_id, rule_index, *drift, *usage_flags


def rule_filter_table(data):
    for order in data.table("orders"):
        if order.o_orderstatus == "F" and (order.o_custkey or 0) < 100:
            price = cells.text(
                Cell(5, is_null=order.o_totalprice is None, d=order.o_totalprice)
            )
            order_date = (
                order.o_orderdate.isoformat(" ", "seconds") if order.o_orderdate else ""
            )
            columns = [str(order.o_orderkey), price, order_date]
            yield order.o_orderkey, dumps(
                {"database": "shop", "table": "orders", "columns": columns}
            )


def rule_dry_run(data):
    by_source = group_by(data.changes, lambda change: change.source_id)
    for config in [
        config for configs in data.forwarders.values() for config in configs
    ]:
        for rule_index, rule in enumerate(config.rules):
            scoped = [
                change
                for change in by_source[config.source_id]
                if in_scope(rule, change)
            ]
            matched = [change for change in scoped if matches(rule, change)]
            overlapping = [
                change
                for change in matched
                if sum(matches(other, change) for other in config.rules) > 1
            ]
            yield config.config_id, rule_index, len(scoped), sum(
                has_out_of_range_ordinal(rule, c) for c in scoped
            ), len(matched), len(overlapping)


def unrouted_changes(data):
    records_per_change = Counter(row[1:5] for row in rules_union_all(data))
    for table_key, changes in group_by(
        data.changes, lambda change: (change.source_id, *change.names)
    ).items():
        counts = [records_per_change[change.key] for change in changes]
        yield *table_key, len(counts), counts.count(0), sum(counts)


def filter_transitions(data):
    for c in data.changes:
        for config in (
            data.forwarders[c.source_id] if c.old_image and c.new_image else []
        ):
            for rule_index, rule in enumerate(config.rules):
                predicate = rule.get("where")
                if in_scope(rule, c) and not has_out_of_range_ordinal(rule, c):
                    can_evaluate = all(
                        c.old_image[n].present and c.new_image[n].present
                        for n in tested(predicate)
                    )
                    if can_evaluate and holds(predicate, c.old_image) != (
                        matches_after := holds(predicate, c.new_image)
                    ):
                        yield config.config_id, *c.key, rule_index, *c.names, c.row_id, (
                            "enter" if matches_after else "leave"
                        )


def _match_rules(changes, rules):
    return [
        (change, index, rule)
        for index, rule in enumerate(rules)
        for change in changes
        if matches(rule, change)
    ]


def _match_purchases(data, conditions):
    return _match_rules(
        data.changes,
        [
            {"database": "shop", "table": "purchases", "where": predicate}
            for predicate in conditions
        ],
    )


def _evaluate_comparisons(data, *comparisons):
    for change, rule_index, rule in _match_purchases(data, map(condition, comparisons)):
        yield *change.key, rule_index, *(
            cells.text(change.image[ordinal]) for ordinal in tested(rule["where"])
        )


def _replace_names_with_ordinals(config_text, ordinals):
    def resolve_column_names(obj):
        if isinstance(columns := obj.get("columns"), list):
            obj["columns"] = [
                ordinals.get(name, 10**6) if isinstance(name, str) else name
                for name in columns
            ]
        for side in ("left", "right"):
            if cells.is_column(obj.get(side)) and obj[side][2:].strip("0123456789"):
                obj[side] = f"$${ordinals.get(obj[side][2:], 10**6)}"
        return obj

    try:
        return json.dumps(
            json.loads(config_text or "", object_hook=resolve_column_names)
        )
    except ValueError:
        return None
