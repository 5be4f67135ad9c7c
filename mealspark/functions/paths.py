"""Column expressions for photo and overlay file names and relative paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealspark.constants import (
    IMAGE_FOLDER,
    OVERLAY_PREFIX,
    PHOTO_EXTENSIONS,
    TEMP_PREFIX,
)
from mealspark.functions.times import format_compact_timestamp


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def has_photo_extension(name: Column) -> Column:
    """Check whether the name ends in .png, .jpg or .jpeg (case-insensitive)."""
    return name.rlike(rf"(?i)\.({'|'.join(PHOTO_EXTENSIONS)})\z")


def is_photo_in_folder(path: Column, folder: str = IMAGE_FOLDER) -> Column:
    """Check whether the path is a direct child of ``folder`` and has a photo extension."""
    return (path == F.concat(F.lit(folder), base_name(path))) & has_photo_extension(
        path
    )


def annotated_path(photo_path: Column) -> Column:
    """Return the path where the gallery expects a photo's overlay."""
    return F.concat(F.lit(OVERLAY_PREFIX), base_name(photo_path))


def original_path(overlay_path: Column) -> Column:
    """Return the source photo path for an overlay, or null if the input is not an overlay path."""
    name = F.substr(overlay_path, F.lit(len(OVERLAY_PREFIX) + 1))
    return F.when(
        overlay_path.startswith(OVERLAY_PREFIX), F.concat(F.lit(IMAGE_FOLDER), name)
    )


def upload_id_prefix(uploaded_at: Column) -> Column:
    """Build an uploaded meal's ID prefix: ``IMG_`` followed by the upload timestamp, to the second."""
    return F.concat(F.lit("IMG_"), format_compact_timestamp(uploaded_at))


def stored_photo_path(image_id: Column) -> Column:
    """Return an upload's storage path. The extension is always .jpg, since readers detect the format from content."""
    return F.concat(F.lit(IMAGE_FOLDER), image_id, F.lit(".jpg"))


def temp_photo_path(uploaded_at: Column, file_name: Column) -> Column:
    """Return the temporary path of a photo uploaded for ad hoc analysis rather than for the meal log."""
    return F.concat(
        F.lit(IMAGE_FOLDER + TEMP_PREFIX),
        format_compact_timestamp(uploaded_at),
        F.lit("_"),
        file_name,
    )
