"""Join a large table to a lookup table on low-cardinality keys such as a source or table name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rowtide.functions.sql import Sql, string_literal
from rowtide.schemas import FILE

# Broadcast threshold for a lookup, measured as its size in JSON. The session config overrides the default.
BROADCAST_BYTES_CONF = "spark.rowtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 32
# Maximum number of files to list in an IN filter.
MAX_NAMED_FILES = 2000

TABLE_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
_SALT_COLUMN = "salt_"


class Lookup:
    """A lookup table that is usually small, and is broadcast only if its size is within the broadcast threshold.

    Unless ``size`` is given, the table is scanned to measure it, so materialize an expensive table first.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        size: int | None = None,
        spread_by: str = "start_pos",
    ):
        self.table = table
        self.keys = list(keys)
        self.spread_by = spread_by
        self.size = (
            table.selectExpr(TABLE_BYTES_EXPR).first()[0] if size is None else size
        )
        self.is_small = self.size <= int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def prefilter(self, rows: DataFrame, condition: Sql = "true") -> DataFrame:
        """Drop unmatched rows if that needs no shuffle. This is only an optimization: unmatched rows may remain."""
        return self.join(rows, "left_semi", condition) if self.is_small else rows

    def join(
        self, rows: DataFrame, how: str = "inner", condition: Sql = "true"
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup on its join keys and an additional ``condition``.

        A lookup that is too large to broadcast falls back to a shuffle join. If ``rows`` has the ``spread_by``
        column, that join is salted to distribute hot keys across many tasks.
        """
        table, join_keys = self.table, self.keys
        if how == "left_anti" and not self.size:
            return rows
        if self.is_small:
            table = broadcast(table)
        elif self.spread_by in rows.columns and self.spread_by not in join_keys:
            rows = rows.selectExpr(
                "*",
                f"pmod(hash({self.spread_by}), {NUM_SALT_BUCKETS}) AS {_SALT_COLUMN}",
            )
            table = table.selectExpr(
                "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS {_SALT_COLUMN}"
            )
            join_keys = [*join_keys, _SALT_COLUMN]
        key_aliases = {key: f"lookup_{key}" for key in join_keys}
        join_condition = " AND ".join(
            [
                *(f"{key} = {alias}" for key, alias in key_aliases.items()),
                f"({condition})",
            ]
        )
        return rows.join(
            table.withColumnsRenamed(key_aliases), expr(join_condition), how
        ).drop(_SALT_COLUMN, *key_aliases.values())


def unseen(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` on ``keys`` against ``existing``, a stored table that grows with the log.

    Forces a sort-merge join. Spark estimates table size from file size, and log positions compress so well that
    it would otherwise collect millions of them on the driver for a broadcast.
    """
    return rows.join(existing.select(*keys).hint("merge"), list(keys), "left_anti")


class FileSet:
    """The log files referenced by a DataFrame, used to prune reads of a table that spans all log files."""

    def __init__(self, rows: DataFrame):
        self.files = rows.select(*FILE).distinct()
        self._named = self.files.limit(MAX_NAMED_FILES + 1).collect()

    def __bool__(self) -> bool:
        return bool(self._named)

    def restrict(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to these files, using Parquet predicate pushdown if there are few, or else a semi-join."""
        if not 0 < len(self._named) <= MAX_NAMED_FILES:
            return table.join(self.files, list(FILE), "left_semi")
        names = ", ".join(
            map(string_literal, sorted({name for _, name in self._named}))
        )
        paths = ", ".join(
            string_literal(f"{source}/{name}") for source, name in self._named
        )
        return table.where(
            f"log_file IN ({names}) AND concat(source_id, '/', log_file) IN ({paths})"
        )
