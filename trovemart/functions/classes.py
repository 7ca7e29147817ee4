"""Classification rules for finds, experience levels, treasure types, weather and description lengths."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND_LOG_TYPE = 2
# Minimum number of finds for each experience level.
LEVELS = {"Starter": 0, "Amateur": 1, "Professional": 4, "Pirate": 11}
# Maximum value of each attribute that defines a treasure type. The minimum is always 0.
TYPE_ATTRIBUTES = {"difficulty": 4, "terrain": 4, "size": 3, "visibility": 2}
# Weather category keys and labels, and the minimum millimetres per reading that count as rain.
RAIN, NO_RAIN, UNKNOWN_WEATHER = 0, 1, 2
WEATHER_LABELS = ("Rain", "No rain", "Unknown")
RAIN_THRESHOLD = Decimal("0.10")
RAIN_TYPE = "decimal(5,2)"
# Inclusive length range of a medium description.
MEDIUM_DESCRIPTION = (20, 40)


def is_find() -> Column:
    """Check whether ``log_type`` marks the treasure as found; null if ``log_type`` is null."""
    return F.expr(f"log_type = {FOUND_LOG_TYPE}")


def experience_level(finds: Column) -> Column:
    """Return the experience level for a find count."""
    return F.coalesce(
        *(
            F.when(finds >= min_finds, level)
            for level, min_finds in reversed(LEVELS.items())
        )
    )


def min_finds_for_level(level: Column) -> Column:
    """Return the minimum find count for a level, which also serves as its sort key."""
    return F.coalesce(
        *(F.when(level == name, min_finds) for name, min_finds in LEVELS.items())
    )


def type_key(
    difficulty_col: str, terrain_col: str, size_col: str, visibility_col: str
) -> Column:
    """Encode the four attribute columns as a type key from 1 to 300; null if any is null or out of range."""
    key_expr = "0"
    for column, max_value in zip(
        (difficulty_col, terrain_col, size_col, visibility_col),
        TYPE_ATTRIBUTES.values(),
    ):
        key_expr = f"({key_expr}) * {max_value + 1} + if({column} BETWEEN 0 AND {max_value}, {column}, NULL)"
    return F.expr(f"{key_expr} + 1")


def rain_amount(reading: Column) -> Column:
    """Round a reading in millimetres half up to two decimals; null for NaN and for values of 1000 or more."""
    # The decimal cast converts via a string, so skip it for the common case of a zero reading.
    return F.when(reading == 0, F.expr(f"CAST(0 AS {RAIN_TYPE})")).otherwise(
        reading.try_cast(RAIN_TYPE)
    )


def is_raining(rain_mm: Column) -> Column:
    """Check whether a rounded rainfall amount meets the rain threshold; null if the amount is null."""
    return rain_mm >= RAIN_THRESHOLD


def weather_key(rain_mm: Column) -> Column:
    """Return the weather category key for a rounded rainfall amount."""
    return (
        F.when(rain_mm.isNull(), UNKNOWN_WEATHER)
        .when(is_raining(rain_mm), RAIN)
        .otherwise(NO_RAIN)
    )


def weather_label(rain_mm: Column) -> Column:
    """Return the weather category label for a rounded rainfall amount."""
    return F.get(F.lit(list(WEATHER_LABELS)), weather_key(rain_mm))


def description_bucket(length: Column) -> Column:
    """Bucket a description length as Short, Medium or Long."""
    min_length, max_length = MEDIUM_DESCRIPTION
    return (
        F.when(length < min_length, "Short")
        .when(length <= max_length, "Medium")
        .otherwise("Long")
    )
