"""Random test tables with low-cardinality values, so ties, duplicates, nulls and boundary cases are common."""

import json
import random
from datetime import timedelta

import numpy as np

from mealspark.schemas import CATALOGUE_NUMERIC_COLUMNS, MEASURES
from tests.builders import NAN, at, make_polygon, make_rectangle

MODELS = ("best_1", "best_2", "best_3")
FOODS = ("kelp", "Kelp", "KELP ", "yam", "Yam", "ñame", "ÑAME", "okra")
USERS = ("ann", "Ann", "ann ", "", "bo", "cy")
PATHS = tuple(
    f"data/{prefix}{name}.png"
    for prefix in ("images/", "old/", "annotated/annotated_")
    for name in "pqrstu"
)
# Generated IDs start here to avoid collisions with the sample tables.
FIRST_ID = 10**9


class RandomRowGenerator:
    """Generate random input rows. Each public method is named after the table it generates."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def _pick(self, *values):
        return self._random.choice(values)

    def _maybe(self, *values):
        return None if self._random.random() < 0.1 else self._pick(*values)

    def _some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self._random.randint(0, max_size))]

    def _with_copies(self, rows: list) -> list:
        return [row for row in rows for _ in range(self._pick(1, 1, 1, 2, 3))]

    def _time(self):
        day = self._pick(0, 1, 2, 4, 7, 8, 13, 14, 21)
        minutes = self._pick(0, 10, 30, 60, 1410, 1430)
        return at("2025-05-25 00:00:00") + timedelta(
            days=day, minutes=minutes, seconds=self._pick(0, 0, 1)
        )

    def _plate(self):
        return self._maybe(NAN, 0.0, -25.0, 9.9, 10.0, 25.0, 26.0, 50.0, 50.1)

    def _confidence(self):
        return self._pick(NAN, 0.05, 0.25, 0.3, 0.55, 0.55, 0.95, 1.0)

    def _polygon(self):
        box = make_rectangle(
            self._pick(0, 25, 50),
            self._pick(0, 0, -0.5),
            self._pick(50, 75, 100),
            self._pick(50, 100),
        )
        return self._pick(
            box,
            box,
            box,
            make_polygon(
                *self._some(lambda: (self._pick(0, 50, 75), self._pick(0, 50)), 5)
            ),
        )

    def _entry(self, *edge_values: float) -> dict:
        numbers = {
            name: self._maybe(*[0.0, 0.5, 1.0, 2.5, 12.0] * 8, *edge_values)
            for name in CATALOGUE_NUMERIC_COLUMNS
        }
        return {**numbers, "ingredients": self._maybe([], ["a"], ["a", "B", "a"])}

    def meal_log(self) -> list:
        def make_row() -> tuple:
            path = self._maybe(*PATHS)
            return (
                self._maybe(*"abcdefgh"),
                self._maybe(*USERS),
                self._maybe(self._time()),
                path,
                self._plate(),
            )

        return self._with_copies([make_row() for _ in range(150)])

    def photos(self) -> list:
        return [(path, self._time(), b"x") for path in self._random.sample(PATHS, 9)]

    def uploads(self) -> list:
        def make_upload() -> tuple:
            name = self._maybe("a.png", "a.JPEG", "a.gif")
            content = self._maybe(b"", b"a", b"a", b"b")
            return self._maybe(*USERS), self._time(), name, content, self._plate()

        return self._with_copies([(FIRST_ID + i, *make_upload()) for i in range(200)])

    def class_names(self) -> list:
        return [
            (model, FIRST_ID + i, self._pick(*FOODS), 0, 0, 0)
            for model in MODELS
            for i in range(4)
        ]

    def food_catalogue(self) -> list:
        return [
            {**self._entry(), "food_key": key, "density": self._pick(0.5, 1.0)}
            for key in ("kelp", "ñame")
        ]

    def catalogue_changes(self) -> list:
        def make_change() -> dict:
            kind = self._maybe("upsert", "upsert", "delete", "Delete")
            key = self._maybe(*FOODS, "", "Default")
            return {
                "changed_at": self._maybe(self._time()),
                "change_kind": kind,
                "food_key": key,
            }

        return self._with_copies(
            [
                {"change_id": FIRST_ID + i, **make_change(), **self._entry(NAN, -1.0)}
                for i in range(80)
            ]
        )

    def detections(self) -> list:
        return [
            (
                model,
                path,
                i,
                FIRST_ID + self._random.randrange(5),
                self._maybe(self._confidence()),
                polygon,
            )
            for model in MODELS
            for path in PATHS
            for i, polygon in enumerate(
                self._some(lambda: self._maybe(self._polygon()), 12)
            )
        ]

    def model_outputs(self) -> list:
        factories = (lambda: self._pick(0, 1), self._confidence, self._polygon)
        return [
            (
                FIRST_ID + i,
                "best_1",
                "p",
                *(self._maybe(self._some(fn, 4)) for fn in factories),
            )
            for i in range(40)
        ]

    def hand_labels(self) -> list:
        def make_region() -> dict:
            return {"food_item": self._pick(*FOODS).lower(), "polygon": self._polygon()}

        return [
            (path, self._pick("train", "valid"), self._some(make_region, 6))
            for path in PATHS[:14]
        ]

    def item_payloads(self) -> list:
        def make_item() -> dict:
            fields = {
                "food_item": self._maybe(*FOODS),
                **{name: self._maybe(0, 0.1, 59.8) for name in MEASURES},
            }
            return {
                name: value
                for name, value in fields.items()
                if self._random.random() < 0.6
            }

        json_texts = [json.dumps(self._some(make_item, 3)) for _ in range(60)]
        payloads = [
            self._maybe(text, text, text[: self._random.randrange(len(text))])
            for text in json_texts
        ]
        return self._with_copies(
            [
                {"payload_id": FIRST_ID + i, "ml_json": text}
                for i, text in enumerate(payloads)
            ]
        )

    def nutrition_history(self) -> list:
        amounts = np.float32(
            [0, 0.1, 10, 10.1, 10.2, 10.5, 11, 499.9, 500, 1000]
        ).tolist()
        items = [
            (
                self._maybe(*FOODS),
                *(self._maybe(*amounts) for _ in MEASURES),
                self._maybe("", "a, B", " b ,A,a"),
            )
            for _ in range(40)
        ]
        rows = []
        for _ in range(150):
            time_text = self._maybe(*[str(self._time())] * 9, "None")
            meal = (
                self._maybe(*"abcdefghijklmnopqrstuvwxyz"),
                self._maybe(*USERS),
                time_text,
                self._maybe(*PATHS),
            )
            meal_items = self._with_copies(self._some(lambda: self._pick(*items), 3))
            rows += [meal + item for item in meal_items] * self._pick(1, 1, 2, 3)
        self._random.shuffle(rows)
        return [(FIRST_ID + i, *row) for i, row in enumerate(rows)]
