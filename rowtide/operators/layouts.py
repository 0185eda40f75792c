"""Build a catalog of table layouts from table map events and detect schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rowtide.codes import ColumnType
from rowtide.functions.binary import bit_is_set, byte_at, bytes_at, first_bits
from rowtide.functions.positions import EVENT_POSITION, file_number
from rowtide.functions.sql import Sql, is_in, bind, ordinals
from rowtide.operators.events import EventLog
from rowtide.operators.ordered import group_by_source
from rowtide.schemas import EVENT_KEY, TABLE_KEY
from rowtide.workspace import materialize

_LAYOUT = (
    f"struct(types, metadata, {first_bits('nullable', 'length(types)')} AS nullable)"
)


def metadata_size(type_code: Sql) -> Sql:
    """Return SQL for the number of metadata bytes a table map stores for a column of this type."""
    return f"""CASE
        WHEN {is_in(type_code, ColumnType.TWO_METADATA_BYTES)} THEN 2
        WHEN {is_in(type_code, ColumnType.ONE_METADATA_BYTE)} THEN 1
        ELSE 0 END"""


def layout_columns_expr(layout: Sql) -> Sql:
    """Return SQL that parses a table map into an array of per-column ``type_code``, ``metadata``, ``is_nullable``."""
    codes = f"transform({ordinals(f'length({layout}.types)')}, ordinal -> {byte_at(f'{layout}.types', 'ordinal')})"
    offsets = f"""aggregate(codes, array(0), (ends, code) ->
        concat(ends, array(element_at(ends, -1) + {metadata_size("code")})))"""
    column = f"""named_struct(
        'type_code', code,
        'metadata', {bytes_at(f"{layout}.metadata", "offsets[ordinal]", metadata_size("code"))},
        'is_nullable', {bit_is_set(f"{layout}.nullable", "ordinal")})"""
    return bind(
        "codes",
        codes,
        bind("offsets", offsets, f"transform(codes, (code, ordinal) -> {column})"),
    )


def catalog(log: EventLog) -> DataFrame:
    """Return one row per column of each source's distinct layouts, with the layout's first table map and map count.

    Table maps are grouped by their raw bytes first, so each distinct layout is parsed into columns only once.
    """
    map_position = f"struct({file_number()} AS file_no, start_pos, log_file, table_id)"
    return (
        log.table_maps()
        .rows.groupBy("source_id", *TABLE_KEY, expr(f"{_LAYOUT} AS layout"))
        .agg(expr(f"min({map_position}) AS first"), count("*").alias("map_count"))
        .selectExpr(
            "*", f"posexplode({layout_columns_expr('layout')}) AS (col_idx, column)"
        )
        .select(
            *(
                "source_id",
                "first.log_file",
                "first.start_pos",
                "col_idx",
                "first.table_id",
                *TABLE_KEY,
            ),
            *(
                "column.type_code",
                F.hex("column.metadata").alias("meta_hex"),
                "column.is_nullable",
                "map_count",
            ),
        )
    )


def detect_schema_drift(log: EventLog) -> DataFrame:
    """Return one row per column ``added``, ``dropped`` or ``altered`` between a table's consecutive table maps.

    Nearly every table map is identical to the previous one. Consecutive duplicates within a file are dropped
    where the file is decoded, so only a few maps per file need to be sorted across files.
    """
    is_changed = "NOT layout <=> previous"
    layout_changes = (
        log.table_maps()
        .transform(lambda df: df.selectExpr("*", f"{_LAYOUT} AS layout"))
        .scan(before={"previous": "layout"}, within=TABLE_KEY)
        .rows.where(is_changed)
        .selectExpr(*EVENT_KEY, *TABLE_KEY, "layout", f"{EVENT_POSITION} AS place")
    )
    table_groups = group_by_source(materialize(layout_changes), *TABLE_KEY)
    column_pairs = f"zip_with({layout_columns_expr('previous')}, {layout_columns_expr('layout')}, (old, new) -> struct(old, new))"
    return (
        table_groups.scan(before={"previous": "layout"})
        .rows.where(f"previous IS NOT NULL AND {is_changed}")
        .selectExpr(
            *EVENT_KEY, *TABLE_KEY, f"posexplode({column_pairs}) AS (col_idx, pair)"
        )
        .where("NOT pair.old <=> pair.new")
        .selectExpr(
            *EVENT_KEY,
            "col_idx",
            *TABLE_KEY,
            "CASE WHEN pair.old IS NULL THEN 'added' WHEN pair.new IS NULL THEN 'dropped' ELSE 'altered' END AS drift",
            "pair.old.type_code AS old_type",
            "pair.new.type_code AS new_type",
        )
    )
