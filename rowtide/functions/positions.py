"""Positions in a source's binlog, ordered by file number, byte offset and row index, never by timestamp."""

from rowtide.functions.sql import Sql

POSITION_TYPE = "struct<file_no:bigint, start_pos:bigint, row_idx:int>"


def file_number(log_file: Sql = "log_file") -> Sql:
    """Parse the suffix after a file name's last dot as a number, so that 1000000 sorts after 999999."""
    return f"try_cast(substring_index({log_file}, '.', -1) AS BIGINT)"


def log_position(
    log_file: Sql = "log_file", position: Sql = "start_pos", row_idx: Sql = "0"
) -> Sql:
    """Build a position struct that sorts in log order within one source."""
    return f"named_struct('file_no', {file_number(log_file)}, 'start_pos', {position}, 'row_idx', {row_idx})"


EVENT_POSITION = log_position()
CHANGE_POSITION = log_position(row_idx="row_idx")
# Range buckets for the log position in ``place``, coarse to fine: 64-file ranges, then 4 MiB ranges within a file.
LOG_BUCKETS = (
    "coalesce(place.file_no DIV 64, -1)",
    f"struct(place.file_no, place.start_pos DIV {4 * 2**20})",
)
