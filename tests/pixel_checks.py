"""Naive reference implementations of the image operations. Reference decoding uses Spark's JVM image source."""

from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from mealspark.vision.decoding import decode_photos
from tests.builders import make_rectangle, table, write_files


def decode_with_library(spark: SparkSession, files: dict) -> dict:
    """Decode files with mealspark and return RGB arrays by file key, skipping unreadable files."""
    keys = list(files)
    photos_df = table(
        spark,
        "photos",
        [{"image_path": str(i), "content": files[key]} for i, key in enumerate(keys)],
    )
    return {
        keys[int(row.image_path)]: np.frombuffer(row.pixels, np.uint8).reshape(
            row.height, row.width, row.channels
        )
        for row in decode_photos(photos_df).filter("decoded").collect()
    }


def decode_with_jvm(spark: SparkSession, directory: Path, files: dict) -> dict:
    """Decode files with Spark's image source and return RGB arrays by file key, skipping unreadable files."""
    keys = list(files)
    write_files(
        directory,
        {f"{index}.img": files[key] for index, key in enumerate(keys) if files[key]},
    )
    images = {}
    for (image,) in (
        spark.read.format("image")
        .option("dropInvalid", True)
        .load(str(directory))
        .collect()
    ):
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        images[keys[int(Path(image.origin).stem)]] = pixels[
            ..., [0, 0, 0] if image.nChannels == 1 else [2, 1, 0]
        ]
    return images


def flood_fill_regions(labels: np.ndarray) -> list[tuple[int, set[tuple[int, int]]]]:
    """Return the label and (row, column) pixels of each 4-connected region, in row-major order."""
    unvisited = {(y, x): int(labels[y, x]) for y, x in np.argwhere(labels).tolist()}
    regions = []
    for start in list(unvisited):
        if start in unvisited:
            label, coords = unvisited.pop(start), [start]
            for y, x in coords:
                for neighbour in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                    if unvisited.get(neighbour) == label:
                        del unvisited[neighbour]
                        coords.append(neighbour)
            regions.append((label, set(coords)))
    return regions


def colour_key_detections(
    images: dict[str, np.ndarray], class_names: list[dict]
) -> list[tuple]:
    """Return the expected detections table rows for the colour-key model best_1."""
    classes = [row for row in class_names if row["model_name"] == "best_1"]
    key_colours = np.array(
        [(row["key_red"], row["key_green"], row["key_blue"]) for row in classes]
    )
    rows = []
    for path, pixels in images.items():
        packed_rgb, colour_indices = np.unique(
            pixels @ [65536, 256, 1], return_inverse=True
        )
        colours = packed_rgb[:, None] // [65536, 256, 1] % 256
        matches = (np.abs(colours[:, None] - key_colours) <= 12).all(axis=2)
        detections = []
        for label, coords in flood_fill_regions(
            (matches @ np.arange(1, len(key_colours) + 1))[colour_indices]
        ):
            (top, left), (bottom, right) = (
                np.min(list(coords), axis=0),
                np.max(list(coords), axis=0) + 1,
            )
            confidence = len(coords) / int((bottom - top) * (right - left))
            if confidence > 0.25:
                box = make_rectangle(
                    8 * left, 8 * top, 8 * (right - left), 8 * (bottom - top)
                )
                detections.append(
                    (
                        "best_1",
                        path,
                        len(detections),
                        classes[label - 1]["class_id"],
                        confidence,
                        box,
                    )
                )
        rows += detections
    return rows


def points_in_polygon(polygon: list[dict], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the points inside a polygon, using leftward ray casting (even-odd rule)."""
    inside = np.zeros(np.broadcast(x, y).shape, bool)
    for a, b in zip(polygon, polygon[1:] + polygon[:1]):
        if a["y"] != b["y"]:
            intersection_x = a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (
                b["y"] - a["y"]
            )
            inside ^= ((a["y"] <= y) != (b["y"] <= y)) & (intersection_x <= x)
    return inside
