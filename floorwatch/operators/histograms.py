"""Histogram-based drift estimation with bounded error that avoids shuffling the readings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.operators.distances import SIDES, pool_samples, summarize_ecdf_steps
from floorwatch.operators.drift import fill_missing_features
from floorwatch.operators.ordering import with_bucket_index
from floorwatch.operators.readings import unpivot_features
from floorwatch.schemas import FEATURES

BIN_EDGES_SCHEMA = "feature string, edges array<double>"


def compute_bin_edges(baseline_values: DataFrame, ks_error: float) -> DataFrame:
    """Compute ascending bin `edges` for each feature.

    The fraction of values strictly between two adjacent edges is at most `ks_error`.
    """
    num_bins = math.ceil(1.25 / ks_error)
    probabilities = F.from_json(
        F.lit(str([i / num_bins for i in range(num_bins + 1)])), "array<double>"
    )
    # The sketch's rank error at both edges of a bin uses the remaining fifth of the error budget.
    edges = F.array_distinct(F.percentile_approx("value", probabilities, 8 * num_bins))
    return baseline_values.groupBy("feature").agg(edges.alias("edges"))


def with_bin(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `bin` index that increases with the value. Each edge gets its own bin to handle ties.

    The baseline CDF is nearly constant within a bin, so evaluating the KS statistic against any
    sample at the bin boundaries is accurate to within the `ks_error` passed to `compute_bin_edges`.
    """
    bounds = [
        {"feature": feature, "value": bound}
        for feature, feature_edges in sorted(edges.collect())
        for edge in feature_edges
        for bound in (edge, math.nextafter(edge, math.inf))
    ]
    return with_bucket_index(values, ["feature", "value"], bounds, "bin")


def compute_histogram_distances(
    bin_counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute distances per group from the baseline and current bin counts at each `value`."""
    window = Window.partitionBy(*group_keys)
    sums = {
        f"{side}_so_far": F.sum(side).over(window.orderBy("value")) for side in SIDES
    }
    sums |= {f"{side}_total": F.sum(side).over(window) for side in SIDES}
    return summarize_ecdf_steps(bin_counts.withColumns(sums), group_keys)


def approx_drift_report(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    ks_error: float = 0.002,
    area_error: float = 0.01,
) -> DataFrame:
    """Return exact counts and approximate KS and Wasserstein distances for each feature.

    The KS statistic is within `ks_error` of the exact value. Bin width is capped at `area_error`
    standard deviations, which bounds the Wasserstein distance error by the same amount.
    """
    baseline_values = unpivot_features(baseline, features)
    pooled = pool_samples(baseline_values, unpivot_features(current, features))
    stddevs = dict(pooled.groupBy("feature").agg(F.stddev_pop("value")).collect())
    bin_width = F.lit(1.0)
    for feature, stddev in stddevs.items():
        bin_width = F.when(
            F.col("feature") == feature, area_error * stddev or 1.0
        ).otherwise(bin_width)
    bin_counts = (
        with_bin(pooled, compute_bin_edges(baseline_values, ks_error))
        .groupBy("feature", "bin", F.rint(F.col("value") / bin_width))
        .agg(
            F.min("value").alias("value"), *(F.sum(side).alias(side) for side in SIDES)
        )
    )
    return fill_missing_features(
        compute_histogram_distances(bin_counts, ["feature"]), features
    )
