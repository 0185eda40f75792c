"""Scalar reference implementation of cells, type conversions and filter rules."""

import codecs
import json
import math
import operator
import re
import struct
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

EPOCH = datetime(1970, 1, 1)
WHOLE = {1, 2, 3, 8, 9, 13, 16, 247, 248}
FLOATS = {4, 5}
DECIMAL = 246
DATES, TIMES = {10, 14}, {11, 19}
INSTANTS = DATES | {7, 12, 17, 18}
STRINGS = {15, 253, 254}
BLOBS = {249, 250, 251, 252}
OPAQUE = {245, 255}

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class Cell(NamedTuple):
    type_code: int
    present: bool = True
    is_null: bool = False
    i: int | None = None
    d: float | None = None
    s: str | None = None
    b: bytes | None = None

    @property
    def blank(self):
        return self.is_null or not self.present


def decode_utf8(data):
    return data.decode(errors="each_byte")


def dumps(value):
    compact = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        compact,
    )


def micros_to_datetime(micros):
    return EPOCH + timedelta(microseconds=micros)


def datetime_to_micros(dt):
    return (dt - EPOCH) // timedelta(microseconds=1)


def text(cell):
    code = cell.type_code
    if cell.blank:
        return ""
    if code in WHOLE:
        return str(cell.i)
    if code in FLOATS:
        return {"nan": "NaN", "inf": "+Inf", "-inf": "-Inf"}.get(
            str(cell.d), f"{cell.d:f}"
        )
    if code in INSTANTS:
        return micros_to_datetime(cell.i).isoformat(" ", "seconds")[
            : 10 if code in DATES else 19
        ]
    if code in TIMES:
        seconds = abs(cell.i) // 10**6
        return f"{'-' * (cell.i < 0)}{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    return (
        decode_utf8(cell.b)
        if code in BLOBS
        else cell.b.hex().upper() if code in OPAQUE else cell.s
    )


def long(cell):
    code, value = cell.type_code, 0
    if cell.blank:
        return 0
    if code in WHOLE:
        value = cell.i
    elif code in FLOATS:
        value = int(cell.d) if math.isfinite(cell.d) else 0
    elif code == DECIMAL or (code in STRINGS and re.fullmatch("[+-]?[0-9]+", cell.s)):
        value = int(Decimal(cell.s))
    elif code in INSTANTS:
        value = cell.i // 10**6
    elif code in TIMES:
        value = int(Decimal(cell.i) / 10**6)
    elif code in BLOBS:
        value = int.from_bytes(cell.b[:8].ljust(8, b"\0"), "little", signed=True)
    return value if -(2**63) <= value < 2**63 else 0


def double(cell):
    if cell.blank or cell.type_code not in FLOATS | STRINGS | {DECIMAL}:
        return float(long(cell))
    if cell.type_code in FLOATS:
        return cell.d
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell.s):
        return float(cell.s) if math.isfinite(float(cell.s)) else 0.0
    return (
        float(cell.s)
        if re.fullmatch("nan|[+-]?(inf|infinity)", cell.s, re.I | re.A)
        else 0.0
    )


def binary(cell):
    if cell.blank:
        return b""
    if cell.type_code in FLOATS:
        return struct.pack("<d", cell.d)
    return cell.s.encode() if cell.type_code in STRINGS else cell.b or b""


def timestamp(cell):
    try:
        return micros_to_datetime(
            cell.i
            if cell.type_code in INSTANTS and not cell.blank
            else long(cell) * 10**6
        )
    except OverflowError:
        return None


def image_text(image):
    if image is None:
        return None
    return dumps(
        [
            False if not cell.present else None if cell.is_null else text(cell)
            for cell in image
        ]
    )


def record(change, columns=()):
    selected = [change.image[ordinal] for ordinal in columns] or change.image
    return {
        "database": change.db_name,
        "table": change.table_name,
        "columns": [text(cell) for cell in selected],
    }


def cells_differ(left, right):
    return left.is_null != right.is_null or (not left.is_null and left[3:] != right[3:])


def compare_cells(left, op, right):
    compare = {"=": operator.eq, ">": operator.gt, ">=": operator.ge}[op]
    code = left.type_code
    if left.blank or right.blank:
        return op == "=" and left.blank and right.blank
    if code == DECIMAL and right.type_code in WHOLE | {DECIMAL}:
        return compare(Decimal(text(left)), Decimal(text(right)))
    converters = [
        (WHOLE | TIMES, long),
        (FLOATS | {DECIMAL}, double),
        (INSTANTS, timestamp if op == "=" else long),
        (STRINGS, lambda cell: text(cell).encode()),
        (BLOBS, binary),
    ]
    return any(
        compare(convert(left), convert(right))
        for codes, convert in converters
        if code in codes
    )


def holds(predicate, image):
    op = (predicate or {}).get("op")
    if not op:
        return True
    if op in ("and", "or"):
        return {"and": all, "or": any}[op](
            holds(predicate[side], image) for side in ("left", "right")
        )
    if op in ("!=", "<", "<="):
        return not holds(
            predicate | {"op": {"!=": "=", "<": ">=", "<=": ">"}[op]}, image
        )
    left, right = (
        image[int(arg[2:])] if is_column(arg) else arg
        for arg in (predicate["left"], predicate["right"])
    )
    if isinstance(left, Cell) and isinstance(right, Cell):
        return compare_cells(left, op, right)
    literal_type = type(right if isinstance(left, Cell) else left)
    convert = {int: long, float: double, str: text}[literal_type]
    left, right = (
        convert(arg) if isinstance(arg, Cell) else literal_type(arg)
        for arg in (left, right)
    )
    return left == right if op == "=" else left > right if op == ">" else left >= right


def is_column(operand):
    return isinstance(operand, str) and operand.startswith("$$")


def tested(expr):
    if not isinstance(expr, dict):
        return [int(expr[2:])] if is_column(expr) else []
    return tested(expr["left"]) + tested(expr["right"]) if expr.get("op") else []


def in_scope(rule, change):
    return rule.get("database") in (None, "", change.db_name) and rule.get("table") in (
        None,
        "",
        change.table_name,
    )


def has_out_of_range_ordinal(rule, change):
    return any(
        ordinal >= len(change.image)
        for ordinal in (rule.get("columns") or []) + tested(rule.get("where"))
    )


def matches(rule, change):
    return (
        in_scope(rule, change)
        and not has_out_of_range_ordinal(rule, change)
        and holds(rule.get("where"), change.image)
    )


def validate_config(config_text):
    """Validate a JSON config and return its status and parsed value (None if invalid)."""
    rule = {"database": str, "table": str, "columns": [int], "where": {"op": str}}
    schema = {
        "mysql": {"user": str, "pass": str, "host": str, "port": int},
        "dest": str,
        "filter": {"filters": [rule]},
    }
    try:
        config = json.loads(config_text or "")
    except ValueError:
        return "bad_json", None
    if not _matches_schema(config, schema):
        return "bad_json", None
    for entry in get_rules(config):
        predicate = entry.get("where") or {}
        if min(entry.get("columns") or [0]) < 0 or (
            predicate.get("op") and not _is_expression(predicate)
        ):
            return "bad_rule", None
    return "ok", config


def get_rules(config):
    return (config.get("filter") or {}).get("filters") or []


def _matches_schema(value, schema):
    if isinstance(schema, dict):
        non_null_keys = [
            key for key in schema if type(value) is dict and value.get(key) is not None
        ]
        return type(value) is dict and all(
            _matches_schema(value[key], schema[key]) for key in non_null_keys
        )
    if isinstance(schema, list):
        return type(value) is list and all(
            _matches_schema(element, schema[0]) for element in value
        )
    return type(value) is schema


def _is_expression(node):
    if not isinstance(node, dict):
        return False
    left, right = operands = node.get("left"), node.get("right")
    if node.get("op") in ("and", "or"):
        return all(map(_is_expression, operands))
    if node.get("op") not in ("=", "!=", ">", ">=", "<", "<=") or {
        type(left),
        type(right),
    } - {str, int, float}:
        return False
    if any(map(is_column, operands)):
        return all(
            re.fullmatch("[0-9]+", operand[2:])
            for operand in operands
            if is_column(operand)
        )
    return float not in map(type, operands) and (
        type(left) is str or bool(re.fullmatch("[+-]?[0-9]+", str(right)))
    )
