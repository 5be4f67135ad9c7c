"""Column expressions that estimate portion weight and nutrients from an outline's area.

Do not reorder the arithmetic: floating-point multiplication is not associative, so a different order can
change the results once they are rounded to one decimal place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealspark.constants import ASSUMED_PLATE_PX, DEFAULT_PLATE_CM, FOOD_HEIGHT_CM
from mealspark.schemas import PER_100G_COLUMNS


def plate_is_unset(plate_cm: Column) -> Column:
    """Check whether a logged plate diameter is null, NaN or zero."""
    return plate_cm.isNull() | F.isnan(plate_cm) | (plate_cm == 0)


def default_plate(plate_cm: Column) -> Column:
    """Return the logged plate diameter, falling back to the default if it is unset."""
    return F.when(plate_is_unset(plate_cm), DEFAULT_PLATE_CM).otherwise(plate_cm)


def calibrate_area(
    area_px: Column, plate_cm: Column, plate_px: Column | float = ASSUMED_PLATE_PX
) -> Column:
    """Convert a pixel area to square centimetres, given that ``plate_cm`` spans ``plate_px`` frame pixels."""
    cm_per_px = plate_cm / plate_px
    return area_px * (cm_per_px * cm_per_px)


def estimate_volume(area_cm2: Column, height_cm: float = FOOD_HEIGHT_CM) -> Column:
    """Estimate food volume in cubic centimetres, assuming a uniform height."""
    return area_cm2 * height_cm


def estimate_weight(volume_cm3: Column, density: Column) -> Column:
    """Estimate the unrounded weight in grams from volume and density."""
    return volume_cm3 * density


def portion_weight(area_px: Column, plate_cm: Column, density: Column) -> Column:
    """Estimate a portion's unrounded weight in grams from its outline area and the logged plate diameter."""
    return estimate_weight(
        estimate_volume(calibrate_area(area_px, default_plate(plate_cm))), density
    )


def scale_nutrients(weight_g: Column, nutrition_facts: Column) -> dict[str, Column]:
    """Scale the seven nutrients to ``weight_g`` without rounding, passing the nutrition density score through."""
    scale_factor = weight_g / 100
    amounts = {
        nutrient: scale_factor * nutrition_facts[per_100g]
        for nutrient, per_100g in PER_100G_COLUMNS.items()
    }
    return {**amounts, "nutrition_density": nutrition_facts["nutrition_density"]}


def format_ingredients(ingredients: Column) -> Column:
    """Join the ingredients into a comma-separated string, which is empty if there are none."""
    return F.concat_ws(", ", ingredients)
