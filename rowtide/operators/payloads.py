"""Parse event headers and payloads into columns.

Each payload parser adds one struct column, which is null for other event types and for payloads truncated
mid-field. All parsing uses Spark expressions over ``event_bytes`` and never fails on malformed input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.codes import CHECKSUM_BYTES, HEADER_BYTES, ColumnType, EventType
from rowtide.functions import times
from rowtide.functions.binary import big_endian, byte_at, bytes_at, little_endian, utf8
from rowtide.functions.sql import Sql, is_in, binary_literal

EVENT_KIND_EXPR = f"""CASE
    WHEN event_type IS NULL THEN 'unreadable'
    WHEN event_type = {EventType.STATEMENT} THEN 'statement'
    WHEN event_type = {EventType.FORMAT} THEN 'format'
    WHEN event_type = {EventType.TABLE_MAP} THEN 'table_map'
    WHEN {is_in("event_type", EventType.INSERTS)} THEN 'insert'
    WHEN {is_in("event_type", EventType.UPDATES)} THEN 'update'
    WHEN {is_in("event_type", EventType.DELETES)} THEN 'delete'
    ELSE 'other' END"""
ROW_VERSION_EXPR = f"""CASE
    WHEN {is_in("event_type", EventType.ROWS_V1)} THEN 1
    WHEN {is_in("event_type", EventType.ROWS_V2)} THEN 2 END"""
IS_ROW_EVENT = is_in("event_type", EventType.ROWS)
HAS_STATEMENT_PAYLOAD = f"length(payload) >= 14 + {byte_at('payload', 8)} + {little_endian('payload', 11, 2)}"

_SIZE_MATCHES_HEADER = f"length(event_bytes) = {little_endian('event_bytes', 9, 4)}"


def filter_by_event_type(events: DataFrame, *event_types: int) -> DataFrame:
    """Keep events whose header type is one of ``event_types``, without decoding them."""
    return events.where(has_event_type(*event_types))


def drop_opaque_events(events: DataFrame) -> DataFrame:
    """Drop complete events whose payload is never parsed. They are valid regardless of context."""
    decodable = has_event_type(
        EventType.STATEMENT, EventType.FORMAT, EventType.TABLE_MAP, *EventType.ROWS
    )
    return events.where(
        f"{decodable} OR ({_SIZE_MATCHES_HEADER} AND length(event_bytes) >= {HEADER_BYTES}) IS NOT TRUE"
    )


def truncate_after_table_id(events: DataFrame, *event_types: int) -> DataFrame:
    """Truncate complete events of ``event_types`` before a shuffle, for jobs that need only their table id.

    The size in the header is rewritten, so the events still count as complete.
    """
    size = HEADER_BYTES + 6 + CHECKSUM_BYTES
    can_truncate = f"length(event_bytes) > {size} AND {has_event_type(*event_types)} AND {_SIZE_MATCHES_HEADER}"
    size_field = binary_literal(size.to_bytes(4, "little"))
    truncated = f"concat({bytes_at('event_bytes', 0, 9)}, {size_field}, {bytes_at('event_bytes', 13, size - 13)})"
    return events.withColumn(
        "event_bytes", F.expr(f"if({can_truncate}, {truncated}, event_bytes)")
    )


def with_header(events: DataFrame) -> DataFrame:
    """Add the header fields (null for a truncated header) and ``is_whole``: whether the event has its declared size."""
    return _with_chained_columns(
        events,
        header_=f"if(length(event_bytes) >= {HEADER_BYTES}, {bytes_at('event_bytes', 0, HEADER_BYTES)}, NULL)",
        event_second=little_endian("header_", 0, 4),
        event_type=byte_at("header_", 4),
        server_id=little_endian("header_", 5, 4),
        event_size=little_endian("header_", 9, 4),
        end_pos=little_endian("header_", 13, 4),
        flags=little_endian("header_", 17, 2),
        event_time=times.timestamp(f"event_second * {times.SECOND}"),
        is_whole="coalesce(event_size = length(event_bytes), false)",
    )


def with_declared_format(events: DataFrame) -> DataFrame:
    """Add ``declared_format`` to format events: the log and server versions and the encoding of later events."""
    version_numbers = "CAST(regexp_extract_all(server_, '[0-9]+', 0) AS ARRAY<DOUBLE>)"
    return _with_parsed_column(
        events,
        "declared_format",
        body_=f"if(is_whole AND event_type = {EventType.FORMAT}, {bytes_at('event_bytes', HEADER_BYTES)}, NULL)",
        server_=f"trim(TRAILING chr(0) FROM {utf8(bytes_at('body_', 2, 50))})",
        created_=little_endian("body_", 52, 4),
        trailer_=f"if({version_numbers} >= array(5D, 6D, 1D), {1 + CHECKSUM_BYTES}, 0)",
        lengths_=bytes_at("body_", 57, "length(body_) - 57 - trailer_"),
        result=f"""if(length(body_) >= 57 + trailer_, named_struct(
            'log_version', {little_endian("body_", 0, 2)},
            'server_version', server_,
            'created_at', if(created_ = 0, NULL, {times.timestamp(f"created_ * {times.SECOND}")}),
            'header_length', {byte_at("body_", 56)},
            'type_lengths', lengths_,
            'checksum_kind', if(trailer_ = 0, 0, {byte_at("body_", "length(body_) - trailer_")}),
            'id_bytes', if({bytes_at("lengths_", EventType.TABLE_MAP - 1, 1)} = X'06', 4, 6)), NULL)""",
    )


def with_payload(events: DataFrame) -> DataFrame:
    """Add ``payload`` to complete events that have a ``format``, and ``table_id`` if the payload starts with one."""
    has_table_id = is_in("event_type", (EventType.TABLE_MAP, *EventType.ROWS))
    size = f"length(event_bytes) - {HEADER_BYTES} - if(format.has_checksum, {CHECKSUM_BYTES}, 0)"
    return _with_chained_columns(
        events,
        payload=f"if(is_whole AND format IS NOT NULL, {bytes_at('event_bytes', HEADER_BYTES, size)}, NULL)",
        id_=f"if({has_table_id}, {bytes_at('payload', 0, 'format.id_bytes')}, NULL)",
        table_id=f"if(length(id_) = format.id_bytes, {little_endian('id_', 0, 6)}, NULL)",
    )


def with_statement(events: DataFrame) -> DataFrame:
    """Add ``statement`` to statement events."""
    return _with_parsed_column(
        events,
        "statement",
        body_=f"if(event_type = {EventType.STATEMENT}, payload, NULL)",
        name_size_=byte_at("body_", 8),
        status_size_=little_endian("body_", 11, 2),
        name_=bytes_at("body_", "13 + status_size_", "name_size_"),
        text_=bytes_at("body_", "14 + status_size_ + name_size_"),
        result=f"""if(length(body_) >= 14 + status_size_ + name_size_, named_struct(
            'thread_id', {little_endian("body_", 0, 4)},
            'run_seconds', {little_endian("body_", 4, 4)},
            'error_code', {little_endian("body_", 9, 2)},
            'status_hex', hex({bytes_at("body_", 13, "status_size_")}),
            'db_name', {utf8("name_")},
            'sql_text', {utf8("text_")}), NULL)""",
    )


def with_declared_map(events: DataFrame) -> DataFrame:
    """Add ``declared_map`` to table maps: database and table names, and column types, metadata and nullability."""
    return _with_parsed_column(
        events,
        "declared_map",
        body_=f"if(event_type = {EventType.TABLE_MAP}, {bytes_at('payload', 'format.id_bytes + 2')}, NULL)",
        db_size_=byte_at("body_", 0),
        db_=bytes_at("body_", 1, "db_size_"),
        table_size_=byte_at("body_", "db_size_ + 2"),
        table_=bytes_at("body_", "db_size_ + 3", "table_size_"),
        columns_=bytes_at("body_", "db_size_ + table_size_ + 4"),
        width_=_read_packed_int("columns_"),
        types_on_=_skip_packed_int("columns_"),
        after_types_=bytes_at("types_on_", "width_"),
        metadata_size_=_read_packed_int("after_types_"),
        metadata_on_=_skip_packed_int("after_types_"),
        result=f"""if(length(metadata_on_) >= metadata_size_ + shiftright(width_ + 7, 3), named_struct(
            'map_pos', start_pos,
            'db_name', {utf8("db_")},
            'table_name', {utf8("table_")},
            'types', {bytes_at("types_on_", 0, "width_")},
            'metadata', {bytes_at("metadata_on_", 0, "metadata_size_")},
            'nullable', {bytes_at("metadata_on_", "metadata_size_", "shiftright(width_ + 7, 3)")}), NULL)""",
    )


def with_row_data(events: DataFrame) -> DataFrame:
    """Add ``row_data`` to row events whose column count matches their ``table_map``, if all types are supported.

    Its ``images`` field holds the rest of the payload, starting at the columns-present bitmaps.
    """
    is_version_2 = is_in("event_type", EventType.ROWS_V2)
    return _with_parsed_column(
        events,
        "row_data",
        body_=f"if({IS_ROW_EVENT}, {bytes_at('payload', 'format.id_bytes')}, NULL)",
        extra_size_=f"if({is_version_2}, {little_endian('body_', 2, 2)}, 0)",
        columns_=f"if({is_version_2} AND extra_size_ < 2, NULL, {bytes_at('body_', '2 + extra_size_')})",
        fits_=f"{_read_packed_int('columns_')} = length(table_map.types) AND NOT {has_unsupported_type('table_map.types')}",
        result=f"""if(fits_, named_struct(
            'row_flags', {little_endian("body_", 0, 2)},
            'extra', if({is_version_2}, {bytes_at("body_", 4, "extra_size_ - 2")}, NULL),
            'images', {_skip_packed_int("columns_")}), NULL)""",
    )


def has_unsupported_type(type_codes: Sql) -> Sql:
    """Check whether a table map's type codes include one whose value length cannot be determined."""
    return f"length(btrim({type_codes}, {binary_literal(ColumnType.SUPPORTED)})) > 0"


def has_event_type(*event_types: int) -> Sql:
    """Check whether the header type in ``event_bytes`` is one of ``event_types``."""
    return f"{bytes_at('event_bytes', 4, 1)} IN ({', '.join(binary_literal([code]) for code in event_types)})"


def _read_packed_int(data: Sql) -> Sql:
    """Read the length-encoded integer at the start of ``data``: one byte, or a marker and 2, 3 or 8 bytes.

    The result is null if the value is malformed or needs over three bytes, which far exceeds any column count.
    """
    first, low, middle, high = (bytes_at(data, offset, 1) for offset in range(4))
    fits_three_bytes = f"""{first} = X'FD' AND length({data}) >= 4
        OR {first} = X'FE' AND {bytes_at(data, 4, 5)} = X'0000000000'"""
    return big_endian(
        f"""CASE
            WHEN {data} IS NULL OR {data} < X'FB' THEN {first}
            WHEN {first} = X'FC' AND length({data}) >= 3 THEN concat({middle}, {low})
            WHEN {fits_three_bytes} THEN concat({high}, {middle}, {low}) END""",
        "INT",
    )


def _skip_packed_int(data: Sql) -> Sql:
    size = f"CASE {bytes_at(data, 0, 1)} WHEN X'FC' THEN 3 WHEN X'FD' THEN 4 WHEN X'FE' THEN 9 ELSE 1 END"
    return bytes_at(data, size)


def _with_chained_columns(events: DataFrame, **steps: Sql) -> DataFrame:
    """Add columns that may refer to earlier ones. Names that end in an underscore are dropped afterwards."""
    projected = events.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in steps.items())
    )
    return projected.drop(*(name for name in steps if name.endswith("_")))


def _with_parsed_column(events: DataFrame, name: str, **steps: Sql) -> DataFrame:
    """Evaluate ``steps`` and add their ``result`` as column ``name``.

    Catalyst pushes a filter below a projection by inlining its expressions, which would repeat each offset for
    every use of every later one. Passing the result through a one-row generator blocks that predicate pushdown.
    """
    return _with_chained_columns(events, **steps).selectExpr(
        "* EXCEPT (result)", f"explode(array(result)) AS {name}"
    )
