"""Convert the row images of a logged table into named, typed columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.codes import INTEGER_BYTES
from rowtide.codes import ColumnType as Type
from rowtide.functions import times
from rowtide.functions.binary import byte_at, bytes_at
from rowtide.functions.cells import as_text, is_null_or_absent, make_cell
from rowtide.functions.records import cell_json, json_string
from rowtide.functions.sql import Sql, is_in, binary_literal, quoted, string_literal
from rowtide.operators import changes as change_ops
from rowtide.operators.layouts import metadata_size
from rowtide.operators.lookups import Lookup
from rowtide.schemas import CHANGE_KEY, TABLE_KEY

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
MAX_DECIMAL_DIGITS = 38

# Maps MySQL type names to Spark types; unlisted types are treated as strings.
_SPARK_TYPES = {
    **{name: name for name in (*INTEGER_TYPES, "float", "double", "date")},
    **{"mediumint": "int", "year": "smallint", "bit": "bigint"},
    **{
        "datetime": "timestamp_ntz",
        "timestamp": "timestamp_ntz",
        "time": "interval day to second",
    },
    **dict.fromkeys(
        ["binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob", "json"],
        "binary",
    ),
    **dict.fromkeys(
        ["geometry", "point", "linestring", "polygon", "geometrycollection"], "binary"
    ),
    **dict.fromkeys(["multipoint", "multilinestring", "multipolygon"], "binary"),
}
# Unsigned integers that need a wider Spark type than their signed form.
_UNSIGNED_TYPES = {
    "tinyint": "smallint",
    "smallint": "int",
    "int": "bigint",
    "bigint": "decimal(20,0)",
}
_DECLARATION_PATTERN = re.compile(
    r"\s*(?P<name>\w*)\s*(?:\((?P<arguments>.*)\))?(?P<options>.*)", re.DOTALL
)
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+), *(\d+)\)")


@dataclass(frozen=True)
class TypedColumn:
    """The output column definition for the cells at one ordinal.

    ``logged_as`` lists the table map type codes accepted for the column; empty accepts any. ``unsigned`` and
    the ENUM or SET labels provide metadata that the binlog does not record.
    """

    name: str
    spark_type: str
    logged_as: tuple[int, ...] = ()
    unsigned: bool = False
    enum_labels: tuple[str, ...] = ()
    set_labels: tuple[str, ...] = ()

    def value_of(self, cell: Sql) -> Sql:
        """Convert a cell from ``normalize_cells`` to this column's type; null if it is missing or incompatible."""
        int_value = f"{cell}.i"
        if self.enum_labels:
            labels = ", ".join(map(string_literal, self.enum_labels))
            return f"if({cell} IS NULL, NULL, coalesce(get(array('', {labels}), try_cast({int_value} AS INT)), ''))"
        if self.set_labels:
            labels = map(string_literal, self.set_labels)
            selected_labels = (
                f"if(getbit({int_value}, {bit}) = 1, {label}, NULL)"
                for bit, label in enumerate(labels)
            )
            return f"if({cell} IS NULL, NULL, concat_ws(',', {', '.join(selected_labels)}))"
        if self.unsigned:
            # Use the logged width, which in older rows may be narrower than the declared width.
            modulus_cases = " ".join(
                f"WHEN {type_code} THEN {256**size}BD"
                for type_code, size in INTEGER_BYTES.items()
            )
            int_value = f"{int_value} + if({int_value} < 0, CASE {cell}.type_code {modulus_cases} END, 0)"
        if self.spark_type.startswith("decimal"):
            return f"coalesce(try_cast({cell}.s AS {self.spark_type}), try_cast({int_value} AS {self.spark_type}))"
        conversions = {
            **{name: f"try_cast({int_value} AS {name})" for name in INTEGER_TYPES},
            "float": f"float({cell}.d)",
            "double": f"{cell}.d",
            "date": times.date(int_value),
            "timestamp_ntz": times.timestamp(int_value),
            "timestamp": f"timestamp_micros({int_value})",
            "interval day to second": times.duration(int_value),
            "string": f"{cell}.s",
            "binary": f"coalesce({cell}.b, binary({cell}.s))",
        }
        if self.spark_type not in conversions:
            raise ValueError(
                f"column {self.name}: no logged type can be read as {self.spark_type}"
            )
        return conversions[self.spark_type]


def parse_column_declaration(name: str, declaration: str) -> TypedColumn:
    """Parse a MySQL type from ``information_schema``, such as ``int unsigned``, into a ``TypedColumn``."""
    parts = _DECLARATION_PATTERN.fullmatch(declaration)
    mysql_type = parts["name"].lower()
    arguments = parts["arguments"] or ""
    if mysql_type in ("enum", "set"):
        labels = tuple(
            label.replace("''", "'")
            for label in re.findall(r"'((?:[^']|'')*)'", arguments)
        )
        return TypedColumn(name, "string", **{f"{mysql_type}_labels": labels})
    if mysql_type in ("decimal", "numeric"):
        precision, _, scale = (arguments or "10").partition(",")
        fits_spark_decimal = int(precision) <= MAX_DECIMAL_DIGITS
        return TypedColumn(
            name,
            (
                f"decimal({int(precision)},{int(scale or 0)})"
                if fits_spark_decimal
                else "string"
            ),
        )
    spark_type = _SPARK_TYPES.get(mysql_type, "string")
    if "unsigned" in parts["options"].lower() and spark_type in INTEGER_TYPES:
        return TypedColumn(
            name, _UNSIGNED_TYPES.get(mysql_type, spark_type), unsigned=True
        )
    return TypedColumn(name, spark_type)


def get_declared_columns(
    catalog: DataFrame, database: str, table: str
) -> dict[int, TypedColumn]:
    """Collect a table's columns from the catalog, keyed by ordinal. MySQL limits a table to 4,096 columns."""
    catalog_rows = sorted(
        change_ops.filter_by_table(catalog, database, table)
        .select("col_idx", "col_name", "col_type")
        .collect()
    )
    if not catalog_rows:
        raise LookupError(f"the catalog does not list {database}.{table}")
    return {
        ordinal: parse_column_declaration(name, declaration)
        for ordinal, name, declaration in catalog_rows
    }


def matches_layout(columns: Sequence[TypedColumn], layout: Sql = "table_map") -> Sql:
    """Build a predicate that checks a table map's column count, types, and decimal precision and scale."""
    predicates = [f"length({layout}.types) = {len(columns)}"]
    metadata_offset = "0"
    for ordinal, column in enumerate(columns):
        type_code = byte_at(f"{layout}.types", ordinal)
        if column.logged_as:
            predicates.append(is_in(type_code, column.logged_as))
        if column.logged_as == (Type.DECIMAL,) and (
            decimal_match := _DECIMAL_PATTERN.fullmatch(column.spark_type)
        ):
            metadata = bytes_at(f"{layout}.metadata", metadata_offset, 2)
            predicates.append(
                f"{metadata} = {binary_literal(map(int, decimal_match.groups()))}"
            )
        metadata_offset += f" + {metadata_size(str(column.logged_as[0]) if len(column.logged_as) == 1 else type_code)}"
    return f"coalesce({' AND '.join(predicates)}, false)"


def normalize_cells(image: Sql, columns: dict[int, TypedColumn]) -> Sql:
    """Replace an image's NULL and absent cells with null, and populate ``s`` for each string column.

    Doing this once per image keeps the expression for each column short, which matters for wide tables.
    """
    string_ordinals = [
        ordinal for ordinal, column in columns.items() if column.spark_type == "string"
    ]
    text_cell = make_cell("cell.type_code", i="cell.i", s=as_text("cell"))
    needs_text = (
        f"cell.s IS NULL AND {is_in('ordinal', string_ordinals)}"
        if string_ordinals
        else "false"
    )
    return f"""transform({image}, (cell, ordinal) ->
        CASE WHEN {is_null_or_absent("cell")} THEN NULL WHEN {needs_text} THEN {text_cell} ELSE cell END)"""


def with_typed_columns(
    changes: DataFrame, columns: dict[int, TypedColumn]
) -> DataFrame:
    """Replace each change's ``image`` with typed columns and ``absent_count``, the number of cells not logged.

    NULL cells, absent cells and out-of-range ordinals all become null.
    """
    absent_count = "size(array_remove(image.present, true)) AS absent_count"
    column_exprs = [
        f"{column.value_of(f'get(image, {ordinal})')} AS {quoted(column.name)}"
        for ordinal, column in columns.items()
    ]
    return changes.selectExpr(
        "* EXCEPT (image)",
        f"{normalize_cells('image', columns)} AS image",
        absent_count,
    ).selectExpr("* EXCEPT (image, absent_count)", *column_exprs, "absent_count")


def with_column_names(
    changes: DataFrame, catalog: DataFrame, name_expr: Sql = "col_name"
) -> DataFrame:
    """Add ``names``, a map from ordinal to column name, which is null for tables missing from the catalog."""
    names = catalog.groupBy(*TABLE_KEY).agg(
        expr(f"map_from_entries(collect_set(struct(col_idx, {name_expr}))) AS names")
    )
    return Lookup(names, TABLE_KEY).join(changes, "left")


def named_records(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a JSON ``record`` of each distinct change's present cells, keyed by name (c0, c1, ... if unknown)."""
    key = """coalesce(names[ordinal], concat('"c', ordinal, '"'))"""
    json_fields = f"transform(image, (cell, ordinal) -> if(cell.present, concat({key}, ':', {cell_json('cell')}), NULL))"
    return with_column_names(
        change_ops.with_current_image(changes), catalog, json_string("col_name")
    ).selectExpr(
        *CHANGE_KEY,
        *TABLE_KEY,
        "op",
        f"concat('{{', array_join({json_fields}, ','), '}}') AS record",
        "size(filter(image, (cell, ordinal) -> cell.present AND names[ordinal] IS NULL)) AS unnamed_count",
    )
