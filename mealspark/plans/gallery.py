"""Queries for the paginated gallery of processed meals."""

from pyspark.sql import DataFrame, SparkSession

from mealspark.constants import PAGE_SIZE
from mealspark.operators import gallery
from mealspark.operators.history import STORED_MEAL_KEY
from mealspark.plans import sql_parts as sql
from mealspark.plans.dashboard import MEAL_SUMMARY_SQL
from mealspark.schemas import DISPLAY_COLUMNS
from mealspark.sources.inputs import read_input, read_inputs

_GALLERY_ENTRIES_SQL = """(
    SELECT row_number() OVER (ORDER BY min(row_id)) AS entry_no, image_id, image_path, user_id, time_text
    FROM nutrition_history GROUP BY image_id, image_path, user_id, time_text)"""


def distinct_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct gallery entries without entry numbers."""
    return gallery.get_gallery_entries(
        read_input(spark, data_dir, "nutrition_history")
    ).select(*STORED_MEAL_KEY)


DISTINCT_MEALS_SQL = (
    "SELECT DISTINCT image_id, image_path, user_id, time_text FROM nutrition_history"
)


def gallery_counts(
    spark: SparkSession, data_dir: str, shown: int = PAGE_SIZE
) -> DataFrame:
    """Compute the pagination counts for the 'load more' button."""
    return gallery.compute_pagination_counts(
        read_input(spark, data_dir, "nutrition_history"), shown
    )


PAGINATION_COUNTS_SQL = f"""
    SELECT count(*) AS total_entries, greatest(total_entries - 10, 0) AS remaining,
           least(remaining, 10)::INT AS next_size
    FROM ({DISTINCT_MEALS_SQL})"""


def gallery_page(
    spark: SparkSession,
    data_dir: str,
    shown: int = PAGE_SIZE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the next page of gallery entries, starting at offset ``shown``."""
    return gallery.gallery_page(
        read_input(spark, data_dir, "nutrition_history"), shown, page_size
    )


SECOND_PAGE_SQL = f"""
    SELECT *, count(*) OVER () AS total_entries, greatest(total_entries - 20, 0) AS remaining,
           least(remaining, 10)::INT AS next_size
    FROM {_GALLERY_ENTRIES_SQL} QUALIFY entry_no BETWEEN 11 AND 20"""


def meal_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gallery entries, numbered in pages of ten, with their totals and item rows."""
    return gallery.meal_gallery(read_input(spark, data_dir, "nutrition_history"))


FULL_GALLERY_SQL = f"""
    SELECT entry_no, (entry_no - 1) // 10 + 1 AS page_no, e.* EXCLUDE (entry_no),
           coalesce(m.calories, 0) AS meal_calories, m.avg_density,
           h.* EXCLUDE (image_id, image_path, user_id, time_text)
    FROM {_GALLERY_ENTRIES_SQL} e LEFT JOIN ({MEAL_SUMMARY_SQL}) m ON m.image_id = e.image_id
    LEFT JOIN nutrition_history h ON h.image_id = e.image_id"""


def gallery_items(
    spark: SparkSession, data_dir: str, shown: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one gallery page with its totals and item rows, without computing the other pages."""
    items = read_input(spark, data_dir, "nutrition_history")
    page = gallery.gallery_page(items, shown, page_size).select(
        "entry_no", *STORED_MEAL_KEY
    )
    return gallery.gallery_items(page, items)


FIRST_PAGE_ITEMS_SQL = (
    f"SELECT * EXCLUDE (page_no) FROM ({FULL_GALLERY_SQL}) WHERE page_no = 1"
)


def meal_items(
    spark: SparkSession, data_dir: str, image_id: str | None = None
) -> DataFrame:
    """Return the item rows for one meal, defaulting to the most recently stored meal."""
    items = read_input(spark, data_dir, "nutrition_history")
    meal_id = gallery.get_last_stored_meal_id(items) if image_id is None else image_id
    return gallery.get_meal_items(items, meal_id).select(
        "row_id", "image_id", *DISPLAY_COLUMNS
    )


LAST_MEAL_ITEMS_SQL = """
    SELECT * EXCLUDE (user_id, time_text, image_path) FROM nutrition_history
    WHERE image_id = (SELECT image_id FROM nutrition_history WHERE image_id IS NOT NULL ORDER BY row_id DESC LIMIT 1)"""


def resolve_display_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the display image for each processed meal and flag missing overlays."""
    return gallery.resolve_display_images(
        *read_inputs(spark, data_dir, "nutrition_history", "photos")
    )


DISPLAY_IMAGES_SQL = f"""
    SELECT image_id, h.image_path AS overlay_path, drawn.image_path IS NULL AS overlay_missing,
           coalesce(drawn.image_path, original.image_path) AS display_path
    FROM (FROM nutrition_history WHERE image_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY row_id) = 1) h
    LEFT JOIN photos drawn ON drawn.image_path = h.image_path
    LEFT JOIN photos original ON original.image_path = {sql.to_photo_path("h.image_path")}"""
