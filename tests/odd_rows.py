"""Synthetic edge-case rows to append to the sample tables. Malformed text is intentional."""

from tests.builders import NAN, at, make_polygon, make_rectangle

# This local time does not exist in New York: daylight saving time skips from 02:00 to 03:00.
DST_GAP_TIME = "2025-03-09 02:30:00"
PHOTO = "data/images/odd + 100%.PNG"
INF = float("inf")


def _make_stored_item(row_id: int, **overrides) -> dict:
    defaults = {
        "image_id": "ODD_1",
        "user_id": "odd",
        "time_text": DST_GAP_TIME,
        "food_item": "Odd Stew",
    }
    return {
        "row_id": 10**15 + row_id,
        **defaults,
        "estimated_weight_g": 10.0,
        "nutrition_density": 50.0,
        **overrides,
    }


def _change(
    change_id: int, changed_at: str, change_kind: str | None, food_key: str, **values
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(changed_at),
        "change_kind": change_kind,
        "food_key": food_key,
        **values,
    }


EDGE_CASE_ROWS = {
    "meal_log": [
        (None, None, None, None, None),
        ("", "", at(DST_GAP_TIME), "", -0.0),
        ("", "", at(DST_GAP_TIME), "", 0.0),
        ("ODD_1", ' a "quoted", \\ user ', at(DST_GAP_TIME), PHOTO, NAN),
        ("ODD_1", ' a "quoted", \\ user ', at("2025-03-09 03:00:00"), PHOTO, -26.0),
        (
            "ODD_1",
            ' a "quoted", \\ user ',
            at("2025-03-09 03:30:01"),
            "no-folder.png",
            1e-7,
        ),
        ("ODD_2", "two\nlines", None, PHOTO, 50.0),
        ("ODD_2", None, at("2025-06-10 12:00:00"), PHOTO, 10.0),
        ("ODD_2", None, at("2025-06-10 12:00:00"), PHOTO, None),
        ("#ODD_3", "🥣", at("2025-06-20 12:00:00"), PHOTO, 500.0),
        ("ODD_4", "null", at("2025-06-10 11:59:59"), "elsewhere/no-folder.png", 26.0),
    ],
    "detections": [
        ("best_1", PHOTO, 0, 900, 0.9, make_rectangle(0, 0, 100, 100)),
        ("best_1", PHOTO, 1, 900, 0.9, make_rectangle(0, 0, 100, 100)),
        ("best_1", PHOTO, 2, 900, 0.25, make_rectangle(0, 0, 50, 100)),
        ("best_1", PHOTO, 3, 900, NAN, make_rectangle(0, 0, 100, 100)),
        ("best_1", PHOTO, 4, 901, 0.35, None),
        ("best_1", PHOTO, 5, 901, 1.0, []),
        (
            "best_1",
            PHOTO,
            6,
            901,
            0.95,
            make_polygon((0, 0), (10, 10), (10, 0), (0, 10)),
        ),
        (
            "best_1",
            PHOTO,
            7,
            902,
            0.6,
            make_rectangle(-999_999.9, -999_999.9, 1_999_999, 1_999_999),
        ),
        (
            "best_1",
            PHOTO,
            8,
            999,
            0.6,
            make_polygon((-0.9, -0.9), (0.9, -0.9), (0.9, 0.9)),
        ),
        ("best_2", PHOTO, 0, 900, 0.9, make_rectangle(0, 0, 50, 100)),
        ("unlisted", PHOTO, 0, 0, 0.9, make_rectangle(0, 0, 50, 100)),
    ],
    "class_names": [
        ("best_1", 900, "ODD STEW", 255, 0, 255),
        ("best_1", 901, "🥣 stew", 0, 255, 255),
        ("best_1", 902, "Default", 255, 255, 0),
        ("best_2", 900, "Odd Stew", 255, 0, 255),
        ("idle", 0, "odd stew", 0, 0, 0),
    ],
    "food_catalogue": [
        {
            "food_key": "odd stew",
            "density": 1.0,
            "cal_100g": 12.5,
            "nutrition_density": 0.25,
        }
    ],
    "catalogue_changes": [
        _change(
            1, "2025-06-10 12:00:00", "upsert", "ODD STEW", density=2.0, cal_100g=1.0
        ),
        _change(
            2, "2025-06-10 12:00:00", "upsert", "odd stew", density=3.0, ingredients=[]
        ),
        _change(3, "2025-06-11 00:00:00", "upsert", "odd stew", density=1.0, fat=INF),
        _change(4, "2025-06-12 00:00:00", None, "odd stew", density=1.0),
        _change(5, "2025-06-15 00:00:00", "delete", "Odd Stew"),
        _change(6, "2025-06-16 00:00:00", "delete", "DEFAULT"),
    ],
    "hand_labels": [
        (
            PHOTO,
            "valid",
            [
                {"food_item": "odd stew", "polygon": make_rectangle(0, 0, 100, 100)},
                {"food_item": "odd stew", "polygon": make_rectangle(0, 0, 100, 100)},
                {"food_item": "unseen", "polygon": []},
            ],
        )
    ],
    "model_outputs": [
        (-1, "best_1", PHOTO, [1, 2], None, [[], []]),
        (-2, "best_1", PHOTO, [1, 2, 3], [0.25, 0.9, 0.9], [[], []]),
        (-3, "best_1", PHOTO, None, None, None),
    ],
    "photos": [
        (PHOTO, at("2025-03-09 03:10:00"), b""),
        ("temp_top.png", at(DST_GAP_TIME), b"x"),
    ],
    "uploads": [
        (-1, "", at(DST_GAP_TIME), ".JPG", b"", 10.0),
        (-2, " ", at(DST_GAP_TIME), "jpg", b"same", 50.0),
        (-3, " ", at("2025-03-09 02:40:00"), "a.png\n", b"same", None),
        (-4, " ", at("2025-03-09 02:50:01"), "a.png", b"same", NAN),
        (-5, " ", at("2025-03-09 03:00:01"), "a.jpeg", b"same", 50.0),
        (-6, None, at(DST_GAP_TIME), None, None, INF),
    ],
    "item_payloads": [
        {"payload_id": -1, "ml_json": '[{"food_item": "cut off"}, {"food_it'},
        {"payload_id": -2, "ml_json": '[{"food_item": "trailing"}] and more'},
        {"payload_id": -3, "ml_json": '[{"food_item": "closed twice"}]]'},
        {"payload_id": -4, "ml_json": "[{'food_item': 'single quotes'}]"},
        {"payload_id": -5, "ml_json": '[{"food_item": "one"}], [{"food_item": "two"}]'},
        {
            "payload_id": -6,
            "ml_json": ' [{}, {"fat_g": null, "calories": 12, "extra": {"sugars_g": [1]}}]\n',
        },
        {
            "payload_id": -7,
            "ml_json": '[{"food_item": "\\ud83e\\udd63 \\"\\u00e9", "ingredients": "", "Fat_G": 1}]',
        },
        {"payload_id": -8, "ml_json": "   "},
    ],
    "nutrition_history": [
        {"row_id": -1},
        *(_make_stored_item(i, calories=500.0) for i in range(4)),
        *(
            _make_stored_item(
                i, calories=0.1, ingredients=" Salt,salt ,, SEA  SALT,\tleek"
            )
            for i in range(4, 10)
        ),
        _make_stored_item(
            10, image_id="", user_id="", food_item="", ingredients="", calories=2000.1
        ),
        _make_stored_item(
            11, image_id="", user_id="", food_item="Unknown", calories=-50.0
        ),
        _make_stored_item(
            12,
            image_id="ODD_2",
            time_text="2025-03-09 2:30:00",
            image_path="data/annotated/annotated_",
        ),
        _make_stored_item(
            13, image_id="ODD_2", time_text="2025-03-09 24:00:00", food_item=None
        ),
        _make_stored_item(
            14, image_id="ODD_2", time_text=f"{DST_GAP_TIME}\n", food_item='a "b" \\ c'
        ),
        _make_stored_item(
            15, image_id="ODD_3", time_text="2025-03-09 23:59:60", food_item=None
        ),
        _make_stored_item(16, image_id=None, time_text="2025-02-29 12:00:00"),
    ],
}
