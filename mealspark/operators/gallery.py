"""Paginated gallery of processed meals, in insertion order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.constants import PAGE_SIZE
from mealspark.distributed.joins import skew_join, filter_by_keys
from mealspark.distributed.ordering import add_row_numbers
from mealspark.distributed.workspace import materialize
from mealspark.functions.paths import original_path
from mealspark.functions.times import format_timestamp
from mealspark.operators.dashboard import summarise_meals
from mealspark.operators.history import STORED_MEAL_KEY
from mealspark.schemas import DISPLAY_COLUMNS


def with_gallery_columns(items: DataFrame) -> DataFrame:
    """Add the ``row_id`` and ``time_text`` columns required by the gallery if they are missing.

    A table written in parallel has no insertion order, so its ``row_id`` is a composite sort key that starts
    with ``meal_time``.
    """
    if "time_text" not in items.columns:
        items = items.withColumn("time_text", format_timestamp(F.col("meal_time")))
    if "row_id" not in items.columns:
        items = items.withColumn(
            "row_id",
            F.struct("meal_time", "image_id", "user_id", "source_path", "det_idx"),
        )
    return items


def get_gallery_entries(items: DataFrame) -> DataFrame:
    """Return one row per meal, with ``first_row_id`` as its gallery sort key."""
    return items.groupBy(*STORED_MEAL_KEY).agg(F.min("row_id").alias("first_row_id"))


def _pagination_columns(
    total_entries: Column, shown: int, page_size: int
) -> list[Column]:
    remaining = F.greatest(total_entries - shown, F.lit(0))
    next_size = F.least(remaining, F.lit(page_size)).cast("int")
    return [
        total_entries.alias("total_entries"),
        remaining.alias("remaining"),
        next_size.alias("next_size"),
    ]


def compute_pagination_counts(
    items: DataFrame, shown: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row with the total, remaining and next-page entry counts for the 'load more' button."""
    return get_gallery_entries(items).agg(
        *_pagination_columns(F.count("*"), shown, page_size)
    )


def gallery_page(
    items: DataFrame, shown: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page of entries at offset ``shown``, with the pagination counts that apply after this page."""
    if shown < 0 or page_size < 1:
        raise ValueError(
            "The number shown cannot be negative and a page needs at least one entry"
        )
    entries = get_gallery_entries(items)
    page = entries.orderBy("first_row_id").offset(shown).limit(page_size)
    # Counting on first_row_id gives both uses of entries the same subplan, so they share one scan and one shuffle.
    total_count = entries.agg(
        F.count("first_row_id") + F.count_if(F.col("first_row_id").isNull())
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("first_row_id", *STORED_MEAL_KEY))
    )
    return (
        page.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .withColumn("total", total_count.scalar())
        .select(
            (F.col("position").cast("long") + shown + 1).alias("entry_no"),
            *(f"entry.{name}" for name in STORED_MEAL_KEY),
            *_pagination_columns(F.col("total"), shown + page_size, page_size),
        )
    )


def _with_totals(entries: DataFrame, items: DataFrame) -> DataFrame:
    totals = summarise_meals(items).select(
        "image_id", F.col("calories").alias("meal_calories"), "avg_density"
    )
    return skew_join(entries, totals, ["image_id"]).fillna(0.0, ["meal_calories"])


def _with_item_rows(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Join entries to their items. Null IDs bypass the join, allowing an inner join that can split skew on either side."""
    joined = entries.join(
        items.select("image_id", "row_id", *DISPLAY_COLUMNS), "image_id"
    )
    return entries.filter(F.col("image_id").isNull()).unionByName(
        joined, allowMissingColumns=True
    )


def gallery_items(page: DataFrame, items: DataFrame) -> DataFrame:
    """Expand a page of entries to one row per item, with meal totals."""
    page = materialize(page, "gallery-page")
    page_items = materialize(filter_by_keys(items, page, "image_id"), "gallery-items")
    return _with_item_rows(_with_totals(page, page_items), page_items)


def meal_gallery(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the full gallery as one row per item, with entry number, page number and meal totals."""
    numbered = add_row_numbers(
        _with_totals(get_gallery_entries(items), items), ["first_row_id"], "entry_no"
    )
    page_no = F.ceil(F.col("entry_no") / page_size).alias("page_no")
    return _with_item_rows(
        numbered.select(
            "entry_no", page_no, *STORED_MEAL_KEY, "meal_calories", "avg_density"
        ),
        items,
    )


def get_last_stored_meal_id(items: DataFrame) -> str | None:
    """Return the ID of the most recently stored meal, or None if there is none."""
    return (
        items.filter(F.col("image_id").isNotNull())
        .agg(F.max_by("image_id", "row_id"))
        .first()[0]
    )


def get_meal_items(items: DataFrame, image_id: str | None) -> DataFrame:
    """Return one meal's rows. Filtering on a literal ID enables predicate pushdown and file skipping."""
    return items.filter(F.col("image_id") == F.lit(image_id))


def resolve_display_images(items: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each meal's display image: its first row's overlay if present in ``files``, else the original photo."""

    def join_file_listing(meals: DataFrame, path_column: str) -> DataFrame:
        listing = files.select(F.col("image_path").alias(f"found_{path_column}"))
        return meals.join(
            listing, F.col(path_column) == F.col(f"found_{path_column}"), "left"
        )

    meals = (
        items.filter(F.col("image_id").isNotNull())
        .groupBy("image_id")
        .agg(F.min_by("image_path", "row_id").alias("overlay_path"))
        .withColumn("original_path", original_path(F.col("overlay_path")))
    )
    return join_file_listing(
        join_file_listing(meals, "overlay_path"), "original_path"
    ).select(
        "image_id",
        "overlay_path",
        F.col("found_overlay_path").isNull().alias("overlay_missing"),
        F.coalesce("found_overlay_path", "found_original_path").alias("display_path"),
    )
