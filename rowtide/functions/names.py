"""Folder names for the tables captured in a binlog."""

from rowtide.functions.sql import Sql

QUARANTINE_FOLDER = "quarantine"


def table_folder(database: Sql = "db_name", table: Sql = "table_name") -> Sql:
    """Build a readable ASCII folder name that is unique per table, even on case-insensitive file systems."""
    slug = (
        f"lower(regexp_replace(concat({database}, '.', {table}), '[^A-Za-z0-9.]', '-'))"
    )
    digest = f"md5(concat({database}, chr(0), {table}))"
    return f"concat(left(trim(LEADING '.' FROM {slug}), 80), '-', left({digest}, 16))"
