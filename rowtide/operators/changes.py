"""Explode row events into change records and provide basic transformations on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first

from rowtide.functions.records import image_text
from rowtide.functions.sql import Sql
from rowtide.schemas import EVENT_KEY, CHANGE_KEY, TABLE_KEY

# Column 0 is the primary key. Select the field before indexing the array so Parquet nested column pruning applies.
ROW_ID = "coalesce(get(old_image.i, 0), get(new_image.i, 0))"


def explode_changes(
    events: DataFrame, *extra_exprs: str, keep_empty: bool = False
) -> DataFrame:
    """Explode decoded ``events`` into one row per change, with its ``op``, ``old_image`` and ``new_image``.

    ``extra_exprs`` are additional expressions to select from the events. With ``keep_empty``, an event without
    changes produces one row with a null ``row_idx``.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    changes = events.selectExpr(
        *EVENT_KEY,
        f"{explode_fn}(changes) AS (row_idx, change)",
        *TABLE_KEY,
        "kind AS op",
        *extra_exprs,
    )
    return changes.selectExpr("* EXCEPT (change)", "change.*")


def explode_current_images(
    events: DataFrame, *extra_exprs: str, keep_empty: bool = False
) -> DataFrame:
    """Explode events like ``explode_changes``, keeping only the current ``image``."""
    changes = explode_changes(events, *extra_exprs, keep_empty=keep_empty)
    return changes.selectExpr(
        "* EXCEPT (old_image, new_image)", f"{current_image_expr()} AS image"
    )


def explode_all_cells(changes: DataFrame) -> DataFrame:
    """Explode both images into one row per ``cell``, with its ``side`` (old or new) and ``col_idx``."""
    images = changes.selectExpr(
        *CHANGE_KEY, "stack(2, 'old', old_image, 'new', new_image) AS (side, image)"
    )
    return images.selectExpr(
        *CHANGE_KEY, "side", "posexplode(image) AS (col_idx, cell)"
    )


def with_json_images(changes: DataFrame) -> DataFrame:
    """Replace the two images with their JSON strings, ``old_cells`` and ``new_cells``."""
    json_images_expr = f"transform(array(old_image, new_image), image -> {image_text('image')}) AS both_texts"
    return changes.selectExpr(
        "* EXCEPT (old_image, new_image)", json_images_expr
    ).selectExpr(
        "* EXCEPT (both_texts)",
        "both_texts[0] AS old_cells",
        "both_texts[1] AS new_cells",
    )


def current_image_expr(
    old: Sql = "old_image",
    new: Sql = "new_image",
    op: Sql = "op",
    prefer_old: bool = False,
) -> Sql:
    """Return SQL for the image used by rules and receivers: the old image for deletes, otherwise the new image.

    ``prefer_old`` selects the old image for updates too. A parsed change with a missing image yields an empty array.
    """
    use_old_image = f"{op} != 'insert'" if prefer_old else f"{op} = 'delete'"
    return f"coalesce(if({use_old_image}, {old}, {new}), array())"


def filter_by_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Filter changes or row events to a single table. Matching is case-sensitive."""
    return df.where((col("db_name") == database) & (col("table_name") == table))


def distinct(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by key. Duplicates are also dropped before the shuffle, so they cannot cause skew."""
    return changes.dropDuplicates(list(CHANGE_KEY))


def with_current_image(changes: DataFrame, prefer_old: bool = False) -> DataFrame:
    """Return deduplicated changes with their current ``image``. The other image is dropped before the shuffle."""
    return distinct(
        changes.selectExpr(
            *CHANGE_KEY,
            *TABLE_KEY,
            "op",
            f"{current_image_expr(prefer_old=prefer_old)} AS image",
        )
    )


def explode_current_cells(changes: DataFrame) -> DataFrame:
    """Explode each distinct change's current image into one row per ``cell``, with its ``col_idx``."""
    return with_current_image(changes).selectExpr(
        *CHANGE_KEY, *TABLE_KEY, "posexplode(image) AS (col_idx, cell)"
    )


def bundle_events(events: DataFrame, prefer_old: bool = False) -> DataFrame:
    """Return decoded events with ``op`` and ``bundle``: each change's ``row_idx`` and current ``image``, in order."""
    image_expr = current_image_expr(
        "change.old_image", "change.new_image", "kind", prefer_old
    )
    bundle_expr = f"transform(changes, (change, row_idx) -> struct(row_idx, {image_expr} AS image)) AS bundle"
    return events.selectExpr("* EXCEPT (kind, changes)", "kind AS op", bundle_expr)


def bundle_changes(changes: DataFrame, prefer_old: bool = False) -> DataFrame:
    """Group parsed changes into the ``bundle_events`` format. Each group is one log event, so its size is bounded."""
    bundle_expr = f"sort_array(collect_set(struct(row_idx, {current_image_expr(prefer_old=prefer_old)} AS image))) AS bundle"
    return changes.groupBy(*EVENT_KEY).agg(
        *(first(name).alias(name) for name in (*TABLE_KEY, "op")), expr(bundle_expr)
    )
