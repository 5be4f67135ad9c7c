"""Trained segmentation networks, published by name to a model directory and run with ONNX Runtime.

``<name>/network.onnx`` takes float32 images of shape (n, 3, height, width) with RGB values from 0 to 255. It outputs
probabilities of shape (n, height, width, labels + 1): one per class ID, followed by one for background (no food).
``<name>/network.json`` holds the ``labels`` by class ID and the ``reach``, the receptive field radius in pixels.
The network can be exported from any framework.
"""

import json
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.errors import ModelUnavailable
from mealspark.operators.detections import of_model
from mealspark.schemas import CLASS_NAMES
from mealspark.sources import folders
from mealspark.sources.tables import create_local_df
from mealspark.vision.masks import find_regions, trace_outline
from mealspark.vision.segmenters import Detection, Model

try:
    import onnxruntime
except ImportError:
    onnxruntime = None

# Network weights are broadcast, so files above this size are rejected.
MAX_NETWORK_BYTES = 2**30
# Probabilities take four bytes per class per pixel, so inference runs on tiles. Small tiles fit in the CPU cache;
# networks with a large receptive field use larger tiles to reduce redundant computation on the overlap.
_MIN_TILE_SIDE, _MAX_TILE_SIDE = 64, 256
_TILE_SIDE_PER_REACH = 32


class NetworkSegmenter:
    """Assigns each pixel its most probable class and returns each connected component with its contour."""

    def __init__(
        self, network: Broadcast, n_labels: int, reach: int, min_region_pixels: int
    ) -> None:
        if onnxruntime is None:
            raise ModelUnavailable("onnxruntime is not installed")
        options = onnxruntime.SessionOptions()
        # Use one thread, since Spark already runs a task on every core.
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(network.value, options)
        self.n_labels = n_labels
        self.reach = reach
        self.min_region_pixels = min_region_pixels
        shape = self._probabilities(np.zeros((48, 64, 3), np.uint8)).shape
        if shape != (48, 64, n_labels + 1):
            raise ModelUnavailable(
                f"probabilities of shape {shape} do not fit {n_labels} labels"
            )

    def _probabilities(self, pixels: np.ndarray) -> np.ndarray:
        input_tensor = np.ascontiguousarray(pixels.transpose(2, 0, 1)[None], np.float32)
        return self.session.run(
            None, {self.session.get_inputs()[0].name: input_tensor}
        )[0][0]

    def _classify(self, pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pixel's label (class ID + 1) and confidence; both are 0 for background.

        Tiles are padded by the receptive field radius, so the result matches inference on the full image.
        """
        labels = np.zeros(pixels.shape[:2], np.min_scalar_type(self.n_labels))
        confidence = np.zeros(pixels.shape[:2], np.float32)
        tile_side = min(
            max(_MIN_TILE_SIDE, _TILE_SIDE_PER_REACH * self.reach), _MAX_TILE_SIDE
        )
        for origin in product(*(range(0, size, tile_side) for size in labels.shape)):
            tile = tuple(slice(start, start + tile_side) for start in origin)
            padded_tile = tuple(
                slice(max(0, span.start - self.reach), span.stop + self.reach)
                for span in tile
            )
            crop = tuple(
                slice(span.start - outer.start, span.stop - outer.start)
                for span, outer in zip(tile, padded_tile)
            )
            probabilities = self._probabilities(pixels[padded_tile])
            class_ids = probabilities.argmax(axis=2)[crop]
            foreground = np.nonzero(class_ids != self.n_labels)
            labels[tile][foreground] = class_ids[foreground] + 1
            confidence[tile][foreground] = probabilities[crop][
                *foreground, class_ids[foreground]
            ]
        return labels, confidence

    def segment(self, pixels: np.ndarray) -> Iterable[Detection]:
        """Yield one detection per region in row-major order, using its mean class probability as the confidence."""
        labels, confidence = self._classify(pixels)
        for region in find_regions(labels, confidence):
            if region.n_pixels >= self.min_region_pixels:
                yield Detection(
                    region.label - 1,
                    region.weight / region.n_pixels,
                    trace_outline(labels, region),
                )


class PublishedNetwork:
    """Reads and writes the artifacts of a named network."""

    def __init__(self, spark: SparkSession, model_dir: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self.path = f"{model_dir}/{folders.validate_folder_name(name)}"

    def publish(self, onnx_bytes: bytes, labels: Sequence[str], reach: int) -> None:
        """Save an ONNX file along with its class labels and receptive field radius."""
        self.write("network.onnx", onnx_bytes)
        self.write(
            "network.json",
            json.dumps({"labels": list(labels), "reach": reach}).encode(),
        )

    def publish_from(self, networks_df: DataFrame) -> None:
        """Look up this network by name in ``networks_df`` and publish it."""
        eligible_df = of_model(networks_df, self.name).filter(
            F.length("content") <= MAX_NETWORK_BYTES
        )
        row = eligible_df.select("content", "labels", "reach").first()
        if row is None:
            raise ModelUnavailable(
                f"There is no network {self.name!r} of at most {MAX_NETWORK_BYTES:,} bytes"
            )
        self.publish(*row)

    def labels(self) -> list[str]:
        """Return the labels, indexed by class ID."""
        return json.loads(self.read("network.json"))["labels"]

    def class_names(self) -> DataFrame:
        """Return this network's rows for the ``class_names`` table."""
        rows = [
            {"model_name": self.name, "class_id": i, "food_item": label}
            for i, label in enumerate(self.labels())
        ]
        return create_local_df(self.spark, rows, CLASS_NAMES)

    def model(self, min_region_pixels: int = 1) -> Model:
        """Wrap the network as a ``Model`` for any photo job. Increase ``min_region_pixels`` to drop small regions."""
        onnx_bytes = self.read("network.onnx")
        metadata = json.loads(self.read("network.json"))
        if len(onnx_bytes) > MAX_NETWORK_BYTES:
            raise ModelUnavailable(
                f"{self.name!r} is too large to broadcast; give a Model that loads it itself"
            )
        network_bc = self.spark.sparkContext.broadcast(onnx_bytes)
        loader = partial(
            NetworkSegmenter,
            network_bc,
            len(metadata["labels"]),
            metadata["reach"],
            min_region_pixels,
        )
        return Model(self.name, loader)

    def write(self, file_name: str, content: bytes) -> None:
        """Write a file to the network's directory."""
        folders.write_bytes(self.spark, f"{self.path}/{file_name}", content)

    def read(self, file_name: str) -> bytes:
        """Read a file from the network's directory."""
        content = folders.read_bytes(self.spark, f"{self.path}/{file_name}")
        if content is None:
            raise ModelUnavailable(
                f"Model {self.name!r} has no {file_name} in {self.path}"
            )
        return content
