"""Builders for small synthetic test inputs."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.schemas import CHANGES_SCHEMA, EVENTS_SCHEMA
from rowtide.sources.tables import SCHEMAS
from tests import writer
from tests.model.cells import Cell
from tests.writer import ABSENT, LogFile, Table

NOON = datetime(2025, 3, 3, 12)
PEOPLE_TABLE = Table("app", "people", [(8,), (15, 128, 0)])


def encode_person_row(row_id, name):
    return [writer.encode_integer(row_id, 8), writer.encode_length_prefixed(name)]


def build_people_log(*names, source_id=1, name="bin.000001"):
    """Build a binlog file with one table map event followed by one insert per name."""
    log = LogFile(source_id, name)
    log.format()
    log.table_map(PEOPLE_TABLE)
    for row_id, person_name in enumerate(names, start=1):
        log.rows(PEOPLE_TABLE, "insert", [encode_person_row(row_id, person_name)])
    return log


def create_events_df(spark, *logs):
    return create_df(
        spark, [row for log in logs for row in log.captured()], EVENTS_SCHEMA
    )


def create_archive_df(spark, files_by_id):
    """Create a binlog_files DataFrame from a mapping of file ID to (log file, content bytes)."""
    rows = [
        (file_id, log.source_id, log.name, NOON, content)
        for file_id, (log, content) in files_by_id.items()
    ]
    return create_df(spark, rows, SCHEMAS["binlog_files"])


def build_change(position, old=None, new=None, received_at=NOON):
    """Build a parsed change for app.people. Row images are lists of integers, strings, None (NULL) or ABSENT."""
    op = "update" if old and new else "insert" if new else "delete"
    images = (
        image and [_to_cell(value)._asdict() for value in image] for image in (old, new)
    )
    return 1, "bin.000001", position, 0, NOON, received_at, "app", "people", op, *images


def changes_of(spark, *changes):
    return create_df(spark, changes, CHANGES_SCHEMA)


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def _to_cell(value):
    if value is None or value is ABSENT:
        return Cell(15, present=value is None, is_null=value is None)
    return Cell(15, s=value) if isinstance(value, str) else Cell(8, i=value)
