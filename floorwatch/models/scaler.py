"""Feature standardisation using the mean and population standard deviation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.values import finite_or_null, is_finite, has_finite_features
from floorwatch.schemas import FEATURES

# Dividing by this preserves precision and lets finite values be squared and summed without overflow.
OVERFLOW_SCALE_FACTOR = 2.0**600


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self) -> list[Column]:
        """Return the standardised feature columns, with null for non-finite values."""
        return standardized_columns(self.features, self.means, self.scales)


def standardized_columns(
    features: Sequence[str],
    means: Sequence[float] | Column,
    scales: Sequence[float] | Column,
) -> list[Column]:
    """Return (value - mean) / scale per feature, given statistics as sequences or array columns."""
    return [
        (finite_or_null(name) - means[i]) / scales[i] for i, name in enumerate(features)
    ]


def standardize(readings: DataFrame, scaler: Scaler) -> DataFrame:
    """Add a z-score column `z_X` for each feature X."""
    names = (f"z_{feature}" for feature in scaler.features)
    return readings.withColumns(dict(zip(names, scaler.columns())))


def scaler_aggregates(features: Sequence[str]) -> list[Column]:
    """Build aggregates over valid rows: `training_rows` and the `means` and `scales` arrays.

    Constant features get scale 1. They are detected by comparing min and max, because rounding can
    leave the standard deviation just above zero. Means and scales stay finite for extreme values.
    """
    means, scales = [], []
    for feature in features:
        has_variance = F.min(feature) < F.max(feature)
        mean, scale = (
            _overflow_safe_moment(agg_fn, feature) for agg_fn in (F.avg, F.stddev_pop)
        )
        means.append(F.when(has_variance, mean).otherwise(F.zeroifnull(F.min(feature))))
        scales.append(F.when(has_variance & (scale > 0), scale).otherwise(1.0))
    return [
        F.count("*").alias("training_rows"),
        F.array(*means).alias("means"),
        F.array(*scales).alias("scales"),
    ]


def fit_scaler(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's `mean` and `scale` over the valid rows; empty if there are none."""
    stats = readings.filter(has_finite_features(features)).agg(
        *scaler_aggregates(features)
    )
    per_feature = F.inline(F.arrays_zip(F.lit(list(features)), "means", "scales"))
    return (
        stats.filter("training_rows > 0")
        .select("training_rows", per_feature.alias("feature", "mean", "scale"))
        .select("feature", "training_rows", "mean", "scale")
    )


def _overflow_safe_moment(agg_fn: Callable[[Column], Column], feature: str) -> Column:
    unscaled = agg_fn(F.col(feature))
    scaled = agg_fn(F.col(feature) / OVERFLOW_SCALE_FACTOR)
    return F.when(is_finite(unscaled), unscaled).otherwise(
        scaled * OVERFLOW_SCALE_FACTOR
    )
