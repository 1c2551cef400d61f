"""Validity checks and display labels for sensor values and predictions."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.schemas import FEATURES


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite; null input returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.when(is_finite(name), F.col(name))


def has_finite_features(features: Sequence[str] = FEATURES) -> Column:
    """Check whether all features are finite, so that a model can score the row."""
    return reduce(operator.and_, map(is_finite, features))


def outlier_label(is_outlier: Column) -> Column:
    """Return 'Outlier' or 'Normal', or null if there is no prediction."""
    return F.when(is_outlier, "Outlier").when(~is_outlier, "Normal")


def threshold_band(
    value: Column, default_band: str, thresholds: Sequence[tuple[Column | float, str]]
) -> Column:
    """Return the band name for the highest threshold reached, or `default_band` if none is.

    `thresholds` must be in ascending order.
    """
    band = F.when(value.isNull(), None)
    for threshold, name in reversed(thresholds):
        band = band.when(value >= threshold, name)
    return band.otherwise(default_band)
