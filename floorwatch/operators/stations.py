"""Activity and health metrics for stations and their sensors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import (
    HOUR,
    SECOND,
    floor_time,
    seconds_between,
    utc_date,
)
from floorwatch.functions.values import finite_or_null
from floorwatch.operators.balance import estimate_task_count
from floorwatch.operators.outliers import verdict_counts
from floorwatch.operators.readings import select_features
from floorwatch.operators.runs import find_runs, merge_runs
from floorwatch.schemas import FEATURES, READING_KEY

# Bounds the relative rank error of approximate quantiles to 1/4000.
QUANTILE_ACCURACY = 4000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def hourly_station_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate prediction counts, outlier rate and finite-value means per station and UTC hour."""
    means = {f"mean_{feature}": F.avg(finite_or_null(feature)) for feature in FEATURES}
    return (
        readings.groupBy(
            "station_id", floor_time("record_time", HOUR).alias("hour_start")
        )
        .agg(*verdict_counts(), *(mean.alias(name) for name, mean in means.items()))
        .selectExpr(
            "station_id",
            "hour_start",
            "normal + outliers + unscored AS readings",
            "outliers",
            "unscored",
            "try_divide(outliers, normal + outliers) AS outlier_rate",
            *means,
        )
    )


def station_silences(readings: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Find gaps in each station's readings; open gaps extend to the table's latest timestamp."""
    # A gap over the threshold cannot fit in one bucket, so each only needs its min and max time.
    buckets = readings.groupBy(
        "station_id", floor_time("record_time", threshold_seconds * SECOND)
    ).agg(
        F.lit(True).alias("state"),
        F.min("record_time").alias("started_at"),
        F.max("record_time").alias("ended_at"),
        F.count("*").alias("length"),
    )
    gap_end = F.coalesce("next_at", readings.agg(F.max("record_time")).scalar())
    return (
        merge_runs(
            buckets,
            ["station_id"],
            threshold_seconds,
            tasks=estimate_task_count(readings),
        )
        .select(
            "station_id",
            F.col("ended_at").alias("silent_from"),
            F.col("next_at").alias("resumed_at"),
            seconds_between("ended_at", gap_end).alias("silent_seconds"),
        )
        .filter(F.col("silent_seconds") > threshold_seconds)
    )


def sensor_faults(
    readings: DataFrame, min_run_length: int = 10, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Find runs of readings where a sensor is 'stuck' (constant value) or 'dead' (no finite value).

    The anomaly model detects neither: it cannot score missing values, and stuck values look normal.
    """
    unpivoted = select_features(readings, features, READING_KEY).unpivot(
        list(READING_KEY), list(features), "feature", "value"
    )
    # NaN equals NaN in Spark, so all missing values share one state. Adding 0 normalizes -0 to 0.
    state = F.coalesce(finite_or_null("value") + 0.0, F.lit(float("nan")))
    sensor_key = ["station_id", "feature"]
    return find_runs(
        unpivoted,
        sensor_key,
        "record_time",
        state,
        keep=f"length >= {min_run_length:d}",
    ).select(
        "station_id",
        "feature",
        F.when(F.isnan("state"), "dead").otherwise("stuck").alias("fault"),
        finite_or_null("state").alias("value"),
        "started_at",
        "ended_at",
        F.col("next_at").alias("recovered_at"),
        F.col("length").alias("readings"),
    )


def approx_feature_quantiles(
    readings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact value counts and approximate p1, p50 and p99 per station and feature."""
    profiles = []
    for feature in features:
        value = finite_or_null(feature)
        profiles.append(
            F.struct(
                F.lit(feature).alias("feature"),
                F.count(value).alias("finite_count"),
                F.count_if(value.isNull()).alias("unusable_count"),
                F.percentile_approx(value, [0.01, 0.5, 0.99], QUANTILE_ACCURACY).alias(
                    "p"
                ),
            )
        )
    return (
        readings.groupBy("station_id")
        .agg(F.array(*profiles).alias("profiles"))
        .select("station_id", F.inline("profiles"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p01", "p[1] AS p50", "p[2] AS p99")
    )


def approx_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct active, alarmed and trailing 7-day active stations per UTC day."""
    alarmed_station_id = F.when(F.col("is_outlier"), F.col("station_id"))
    daily_sketches = readings.groupBy(utc_date("record_time").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("station_id", SKETCH_BITS).alias("sketch"),
        F.hll_sketch_estimate(F.hll_sketch_agg(alarmed_station_id, SKETCH_BITS)).alias(
            "alarmed_stations"
        ),
    )
    daily_cols = ("readings", "active_stations", "alarmed_stations")
    return (
        daily_sketches.withColumn("active_stations", F.hll_sketch_estimate("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("record_date"))
        .agg(
            *(
                F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in daily_cols
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_stations"),
        )
        .filter("readings IS NOT NULL")
    )
