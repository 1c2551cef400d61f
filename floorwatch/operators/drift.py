"""Statistical tests for distribution drift between baseline and current readings."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorwatch.functions.clock import epoch_micros, utc_date
from floorwatch.functions.values import finite_or_null
from floorwatch.kernels.kolmogorov import ks_p_value
from floorwatch.operators.distances import PeriodSamples, paired_distances, pool_samples
from floorwatch.operators.ordering import with_bucket_index
from floorwatch.operators.readings import unpivot_features, select_features
from floorwatch.schemas import FEATURES
from floorwatch.sources.local import create_local_dataframe

ALPHA = 0.05
COUNT_COLUMNS = ("baseline_count", "current_count")
# Sentinel date, earlier than any reading, that represents the baseline in daily comparisons.
BASELINE_PERIOD = date(1600, 1, 1)
# Placeholder feature for readings with no finite values, which still count as new data.
BLANK = "_blank"


def feature_distances(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return finite value counts and exact KS and Wasserstein distances for each feature."""
    pooled = pool_samples(
        unpivot_features(baseline, features), unpivot_features(current, features)
    )
    return fill_missing_features(paired_distances(pooled), features)


def ks_statistic(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the maximum gap between the two empirical CDFs for each feature."""
    return feature_distances(baseline, current, features).drop("wasserstein_distance")


def wasserstein_distance(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the area between the two empirical CDFs for each feature, in that feature's units."""
    return feature_distances(baseline, current, features).drop("ks_statistic")


def ks_test(distances: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `ks_p_value` and `drifted` (p < alpha), with no multiple testing correction."""

    @F.arrow_udf("double")
    def compute_p_values(statistics: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        test_inputs = zip(statistics.to_pylist(), n.to_pylist(), m.to_pylist())
        return pa.array(
            [None if t[0] is None else ks_p_value(*t) for t in test_inputs],
            pa.float64(),
        )

    columns = list(distances.columns)
    p_value = compute_p_values("ks_statistic", *COUNT_COLUMNS).alias("ks_p_value")
    columns.insert(columns.index("ks_statistic") + 1, p_value)
    drifted = (F.col("ks_p_value") < alpha).eqNullSafe(True)
    return distances.select(columns).withColumn("drifted", drifted)


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a KS test per feature. `any_drift` is true on every row if any feature drifted."""
    results = ks_test(feature_distances(baseline, current, features), alpha)
    return results.withColumn(
        "any_drift", F.bool_or("drifted").over(Window.partitionBy())
    )


def drift_by_station(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each station that has values in both samples against its own baseline."""
    samples = (
        unpivot_features(df, features, ["station_id"]) for df in (baseline, current)
    )
    return grouped_ks_tests(
        paired_distances(pool_samples(*samples), ["station_id"]), alpha
    )


def drift_by_day(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each UTC day of the current readings against the full baseline."""
    baseline_df = baseline.withColumn("period", F.lit(BASELINE_PERIOD))
    samples = _build_period_samples(
        baseline_df, current.withColumn("period", utc_date("record_time")), features
    )
    comparisons = {
        day: ([BASELINE_PERIOD], [day])
        for day in samples.periods()
        if day != BASELINE_PERIOD
    }
    roles = build_comparison_roles(
        current.sparkSession, comparisons, "record_date date, period date"
    )
    return grouped_ks_tests(samples.distances(roles, "record_date"), alpha)


def drift_as_of(
    baseline: DataFrame,
    current: DataFrame,
    check_times: Sequence[datetime],
    features: Sequence[str] = FEATURES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each feature at each check time, using all current readings strictly before that time.

    `status` is 'no_new_data' if there are no such readings, otherwise 'drift' or 'no_drift'. All
    tests share the same scans, and readings are not replicated per check time.
    """
    spark = current.sparkSession
    cutoffs = sorted(set(map(epoch_micros, check_times)))
    with_micros = current.withColumn("micros", F.unix_micros("record_time"))
    with_micros = with_micros.filter(
        F.col("record_time") < F.timestamp_micros(F.lit(max(cutoffs, default=0)))
    )
    current_df = with_bucket_index(
        with_micros, ["micros"], [{"micros": cutoff} for cutoff in cutoffs], "period"
    )
    placeholder = F.when(F.coalesce(*map(finite_or_null, features)).isNull(), 0.0)
    current_df = select_features(current_df, features, ["period"]).withColumn(
        BLANK, placeholder
    )
    baseline_df = baseline.withColumns({"period": F.lit(-1), BLANK: F.lit(None)})
    samples = _build_period_samples(baseline_df, current_df, [*features, BLANK])
    comparisons = {
        cutoff: ([-1], range(index + 1)) for index, cutoff in enumerate(cutoffs)
    }
    roles = build_comparison_roles(spark, comparisons, "micros bigint, period int")
    feature_column = F.explode(F.lit([*features, BLANK])).alias("feature")
    test_keys = roles.select("micros", feature_column).distinct()
    distances = test_keys.join(
        samples.distances(roles, "micros"), test_keys.columns, "left"
    )

    has_new_data = F.max("current_count").over(Window.partitionBy("micros")) > 0
    has_drift = F.bool_or("drifted").over(Window.partitionBy("micros"))
    status = F.when(has_drift, "drift").when(has_new_data, "no_drift")
    results = ks_test(distances.fillna(0, COUNT_COLUMNS).repartition("micros"), alpha)
    return results.select(
        F.timestamp_micros("micros").alias("checked_at"),
        "feature",
        status.otherwise("no_new_data").alias("status"),
        *results.drop(*test_keys.columns).columns,
    ).filter(F.col("feature") != BLANK)


def build_comparison_roles(
    spark: SparkSession,
    comparisons: Mapping[object, tuple[Sequence, Sequence]],
    schema: str,
) -> DataFrame:
    """Build the `roles` DataFrame for `PeriodSamples.distances`.

    `comparisons` maps each comparison key to its (baseline periods, current periods).
    `schema` is a DDL string declaring the comparison key column followed by `period`.
    """
    roles = [
        {
            schema.split()[0]: key,
            "period": period,
            "baseline": 1 - side_index,
            "current": side_index,
        }
        for key, periods_by_side in comparisons.items()
        for side_index, periods in enumerate(periods_by_side)
        for period in periods
    ]
    return create_local_dataframe(spark, roles, f"{schema}, baseline int, current int")


def grouped_ks_tests(distances: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run `ks_test` in parallel for all groups that have values in both samples."""
    # The data is small but exact p-values are expensive, so repartition to avoid a single task.
    parallelism = distances.sparkSession.sparkContext.defaultParallelism
    return ks_test(
        distances.filter("ks_statistic IS NOT NULL").repartition(parallelism), alpha
    )


def fill_missing_features(distances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each feature that has no values in either sample."""
    default_rows = [
        {"feature": feature, **dict.fromkeys(COUNT_COLUMNS, 0)} for feature in features
    ]
    combined = distances.union(
        create_local_dataframe(
            distances.sparkSession, default_rows, distances.schema.toDDL()
        )
    )
    aggregates = (F.max(name).alias(name) for name in distances.drop("feature").columns)
    # One partition is enough because there are at most two rows per feature.
    return combined.repartition(1).groupBy("feature").agg(*aggregates)


def _build_period_samples(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> PeriodSamples:
    baseline_values, current_values = (
        unpivot_features(df, features, ["period"]) for df in (baseline_df, current_df)
    )
    return PeriodSamples(baseline_values.unionByName(current_values))
