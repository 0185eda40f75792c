"""Skew-tolerant window operations over ordered groups of any size.

Log processing often needs values from neighboring rows, such as the latest table map or a row's previous
change. A plain window puts each group into one task, and a single source, file or row may account for a
large share of the data. Such a group is split into *buckets*, consecutive ranges of its sort order. Windows
then run within each bucket, and only one summary row per bucket is carried across the group. If there are
still many summaries, they are in turn grouped into coarser buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.positions import LOG_BUCKETS
from rowtide.functions.sql import Sql
from rowtide.schemas import IMAGE_TYPE
from rowtide.workspace import materialize

# A group is hot if it exceeds the rows per core, clamped to these bounds. The session config overrides that threshold.
SMALL_GROUP_ROWS = 20_000
LARGE_GROUP_ROWS = 20_000_000
HOT_GROUP_ROWS_CONF = "spark.rowtide.hotGroupRows"
# With more hot groups than this, all groups are split instead of broadcasting the hot keys.
MAX_HOT_GROUPS = 10_000

# Decoding and replay cost far more per byte than AQE assumes, so it would coalesce a modest input into too
# few partitions. The partition count is set explicitly instead, to keep rows per task within this range.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 2_000, 500_000
_MAX_TASKS = 2**18
# A row with decoded images is about 10x the size of an event. This caps such rows per task and per unsplit group.
MAX_IMAGE_ROWS = 50_000


@dataclass(frozen=True)
class SkewStats:
    """The total number of ``rows``, and the ``hot`` groups that would cause straggler tasks.

    ``hot`` has at most ``MAX_HOT_GROUPS`` rows. It is None if no group is hot, or too many are (``all_hot``).
    ``task_rows`` is the approximate maximum number of rows per task.
    """

    rows: int
    hot: DataFrame | None = None
    all_hot: bool = False
    task_rows: int = _MAX_TASK_ROWS

    @classmethod
    def of(cls, sizes: DataFrame, has_images: bool = False) -> Self:
        """Compute stats from each group's key columns and ``count``. ``has_images`` selects lower row limits."""
        spark = sizes.sparkSession
        total_rows, max_group_size = (
            value or 0 for value in sizes.selectExpr("sum(count)", "max(count)").first()
        )
        task_rows, group_rows = (
            (MAX_IMAGE_ROWS, MAX_IMAGE_ROWS)
            if has_images
            else (_MAX_TASK_ROWS, LARGE_GROUP_ROWS)
        )
        rows_per_core = min(
            total_rows // spark.sparkContext.defaultParallelism, group_rows
        )
        threshold = int(
            spark.conf.get(HOT_GROUP_ROWS_CONF, None)
            or max(SMALL_GROUP_ROWS, rows_per_core)
        )
        if max_group_size <= threshold:
            return cls(total_rows, task_rows=task_rows)
        hot_groups = (
            sizes.where(f"count > {threshold}").limit(MAX_HOT_GROUPS + 1).toArrow()
        )
        all_hot = len(hot_groups) > MAX_HOT_GROUPS
        return cls(
            total_rows,
            None if all_hot else spark.createDataFrame(hot_groups),
            all_hot,
            task_rows,
        )

    def separate(
        self, rows: DataFrame, group_cols: list[str]
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Split ``rows`` into regular groups and hot groups, returning None for a side with no groups."""
        if self.hot is None:
            return (None, rows) if self.all_hot else (rows, None)
        hot_keys = broadcast(self.hot)
        return rows.join(hot_keys, group_cols, "left_anti"), rows.join(
            hot_keys, group_cols, "left_semi"
        )

    def partition(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition a subset of the counted rows by ``keys``."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(cores, self.rows // _MIN_TASK_ROWS + 1),
            min(self.rows // self.task_rows, _MAX_TASKS),
        )
        return rows.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Totally ordered groups of rows: ``whole`` holds those that fit one task, ``split`` the bucketed ones.

    ``bucket_exprs`` are non-decreasing expressions over the ``order`` columns, listed from coarse to fine.
    Each bucket must contain a bounded number of next-level buckets, or of rows at the finest level. Grouping
    columns must not be null.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    split: DataFrame | None
    levels: Sequence[str]
    stores_summaries: bool

    @classmethod
    def all_split(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        bucket_exprs: Sequence[Sql],
    ) -> Self:
        """Bucket every group, for a single scan of a few large groups such as sources. Does not deduplicate."""
        levels = _bucket_level_columns(bucket_exprs)
        return cls(
            group_cols,
            order_cols,
            None,
            rows.withColumns(levels),
            list(levels),
            stores_summaries=False,
        )

    @classmethod
    def split_if_hot(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        bucket_exprs: Sequence[Sql],
        stats: SkewStats | None = None,
    ) -> Self:
        """Bucket only the hot groups among many, and deduplicate on the group and order columns.

        The groups are counted first, unless ``stats`` is given. Regular groups then need a single shuffle,
        reused by deduplication and every later scan. Hot groups are deduplicated before repartitioning and
        are materialized, as are their summaries; otherwise each scan would double the upstream plan.
        """
        has_images = IMAGE_TYPE.replace(" ", "") in rows.schema.simpleString()
        stats = stats or SkewStats.of(rows.groupBy(*group_cols).count(), has_images)
        regular_df, hot_df = stats.separate(rows, list(group_cols))
        dedup_cols = [*group_cols, *order_cols]
        levels = _bucket_level_columns(bucket_exprs)
        if regular_df is not None:
            regular_df = stats.partition(regular_df, *group_cols).dropDuplicates(
                dedup_cols
            )
        if hot_df is not None:
            hot_df = stats.partition(
                materialize(hot_df.dropDuplicates(dedup_cols)).withColumns(levels),
                *group_cols,
                *levels,
            )
        return cls(
            group_cols,
            order_cols,
            regular_df,
            hot_df,
            list(levels),
            stores_summaries=True,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        if self.split is None:
            return self.whole
        split_df = self.split.drop(*self.levels)
        return split_df if self.whole is None else self.whole.unionByName(split_df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation, which must preserve its input columns."""
        return self._apply(func, func)

    def scan(
        self,
        *,
        before: Mapping[str, Sql] | None = None,
        after: Mapping[str, Sql] | None = None,
        totals: Mapping[str, Sql] | None = None,
        within: Sequence[str] = (),
    ) -> Self:
        """Add window columns over each group, further partitioned by any ``within`` columns.

        Each mapping goes from a new column's name to an expression. ``before`` gives its last non-null
        value in a preceding row; ``after`` gives its value in the next row; ``totals`` gives its running
        total, including the current row. Values in ``totals`` must not be null.
        """
        scan = _WindowScan(
            [*self.group, *within], self.order, before or {}, after or {}, totals or {}
        )
        return self._apply(
            scan.over, lambda rows: scan.over(rows, self.levels, self.stores_summaries)
        )

    def _apply(
        self,
        whole_func: Callable[[DataFrame], DataFrame],
        split_func: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            whole=None if self.whole is None else whole_func(self.whole),
            split=None if self.split is None else split_func(self.split),
        )


def group_by_source(rows: DataFrame, *extra_keys: str) -> OrderedGroups:
    """Group rows by source and any ``extra_keys``, ordered by log position (``place``)."""
    return OrderedGroups.all_split(
        rows, ["source_id", *extra_keys], ["place"], LOG_BUCKETS
    )


@dataclass(frozen=True)
class _WindowScan:
    keys: Sequence[str]
    order: Sequence[str]
    before: Mapping[str, Sql]
    after: Mapping[str, Sql]
    totals: Mapping[str, Sql]

    def over(
        self,
        rows: DataFrame,
        levels: Sequence[str] = (),
        materialize_summaries: bool = False,
    ) -> DataFrame:
        """Scan whole groups or, given ``levels``, scan each bucket and merge in values carried from the others."""
        inputs = {**self.before, **self.after, **self.totals}
        rows = rows.withColumns({name: F.expr(expr) for name, expr in inputs.items()})
        window = Window.partitionBy(*self.keys, *levels).orderBy(*self.order)
        window_cols = self._along(window)
        if not levels:
            return rows.withColumns(window_cols)

        carry_df = self._outside_each_stretch(rows, levels)
        joined = rows.join(
            materialize(carry_df) if materialize_summaries else carry_df,
            [*self.keys, *levels],
        )
        is_last = isnull(lead(levels[0]).over(window))
        combined = {
            **{
                name: coalesce(window_cols[name], _carry_column_name(name))
                for name in self.before
            },
            **{
                name: when(is_last, col(_carry_column_name(name))).otherwise(
                    window_cols[name]
                )
                for name in self.after
            },
            **{
                name: window_cols[name] + col(_carry_column_name(name))
                for name in self.totals
            },
        }
        return joined.withColumns(combined).drop(*map(_carry_column_name, combined))

    def _outside_each_stretch(
        self, rows: DataFrame, levels: Sequence[str]
    ) -> DataFrame:
        """Compute the values carried into each bucket by running the same scan over one summary row per bucket."""
        sort_key = struct(*self.order)
        summaries = rows.groupBy(*self.keys, *levels).agg(
            *(
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in self.before
            ),
            *(min_by(name, sort_key).alias(name) for name in self.after),
            *(F.sum(name).alias(name) for name in self.totals),
        )
        carry_exprs = [
            {_carry_column_name(name): name for name in names}
            for names in (self.before, self.after, self.totals)
        ]
        scanned = _WindowScan(self.keys, levels, *carry_exprs).over(
            summaries, levels[:-1]
        )
        preceding_totals = {
            _carry_column_name(name): col(_carry_column_name(name)) - col(name)
            for name in self.totals
        }
        return scanned.withColumns(preceding_totals).drop(
            *self.before, *self.after, *self.totals
        )

    def _along(self, window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.before
            },
            **{name: lead(name).over(window) for name in self.after},
            **{name: F.sum(name).over(running_window) for name in self.totals},
        }


def _bucket_level_columns(bucket_exprs: Sequence[Sql]) -> dict[str, Column]:
    return {f"stretch_{level}": F.expr(expr) for level, expr in enumerate(bucket_exprs)}


def _carry_column_name(name: str) -> str:
    return f"outside_{name}"
