"""Zone classification and range validation for readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from paceline.schemas import PLAUSIBLE_RANGES, SPEED

RED_ZONE = "Red zone"
SAFE_ZONE = "Safe zone"


def is_red(speed: Column | str = SPEED, threshold: str = "threshold_speed") -> Column:
    """Return whether the speed is strictly above the threshold. The result is false, not null, if either is null."""
    speed = col(speed) if isinstance(speed, str) else speed
    return coalesce(speed > col(threshold), lit(False))


def zone(threshold: str = "threshold_speed") -> Column:
    return when(is_red(threshold=threshold), RED_ZONE).otherwise(SAFE_ZONE)


def is_in_valid_range(measure: str) -> Column:
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def nullify_outliers(measure: str) -> Column:
    """Return the measure with out-of-range values replaced by null."""
    return when(is_in_valid_range(measure), col(measure))


def is_moving() -> Column:
    return is_in_valid_range(SPEED) & (col(SPEED) > 0)
