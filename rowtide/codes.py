"""Constants defined by the MySQL binary log format, version 4."""

# The magic bytes that start every log file, and the sizes of an event's header and checksum.
MAGIC = b"\xfebin"
HEADER_BYTES = 19
CHECKSUM_BYTES = 4


class EventType:
    """Event type codes. Row events have one code for version 1 and one for version 2."""

    STATEMENT = 2
    FORMAT = 15
    COMMIT = 16
    TABLE_MAP = 19
    INSERTS = (23, 30)
    UPDATES = (24, 31)
    DELETES = (25, 32)

    ROWS_V1 = (23, 24, 25)
    ROWS_V2 = (30, 31, 32)
    ROWS = ROWS_V1 + ROWS_V2


class ColumnType:
    """Column type codes, followed by groups of types that share conversion and comparison semantics."""

    OLD_DECIMAL = 0
    TINYINT = 1
    SMALLINT = 2
    INT = 3
    FLOAT = 4
    DOUBLE = 5
    NULL = 6
    OLD_TIMESTAMP = 7
    BIGINT = 8
    MEDIUMINT = 9
    DATE = 10
    OLD_TIME = 11
    OLD_DATETIME = 12
    YEAR = 13
    NEW_DATE = 14
    VARCHAR = 15
    BIT = 16
    TIMESTAMP = 17
    DATETIME = 18
    TIME = 19
    JSON = 245
    DECIMAL = 246
    ENUM = 247
    SET = 248
    TINYBLOB = 249
    MEDIUMBLOB = 250
    LONGBLOB = 251
    BLOB = 252
    VAR_STRING = 253
    CHAR = 254
    GEOMETRY = 255

    INTEGERS = (BIGINT, INT, TINYINT, SMALLINT, MEDIUMINT)
    CHOICES = (ENUM, SET, BIT)
    WHOLE_NUMBERS = (*INTEGERS, YEAR, *CHOICES)
    FLOATS = (DOUBLE, FLOAT)
    DATES = (DATE, NEW_DATE)
    DATETIMES = (DATETIME, OLD_DATETIME)
    TIMESTAMPS = (TIMESTAMP, OLD_TIMESTAMP)
    INSTANTS = DATETIMES + TIMESTAMPS + DATES
    TIMES = (TIME, OLD_TIME)
    STRINGS = (VARCHAR, CHAR, VAR_STRING)
    BLOBS = (BLOB, TINYBLOB, MEDIUMBLOB, LONGBLOB)
    OPAQUE = (JSON, GEOMETRY)
    SUPPORTED = (
        *WHOLE_NUMBERS,
        *FLOATS,
        DECIMAL,
        *INSTANTS,
        *TIMES,
        *STRINGS,
        *BLOBS,
        *OPAQUE,
        NULL,
    )

    # Size of a column's metadata in a table map event; all other types have none.
    ONE_METADATA_BYTE = (*FLOATS, TIMESTAMP, DATETIME, TIME, *BLOBS, *OPAQUE)
    TWO_METADATA_BYTES = (OLD_DECIMAL, DECIMAL, *STRINGS, *CHOICES)


# Storage size of each integer type.
INTEGER_BYTES = {
    ColumnType.TINYINT: 1,
    ColumnType.SMALLINT: 2,
    ColumnType.MEDIUMINT: 3,
    ColumnType.INT: 4,
    ColumnType.BIGINT: 8,
}
