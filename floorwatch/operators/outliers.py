"""Reports on the outlier predictions stored with the readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.clock import timestamp_literal, parse_time_range, shift_time
from floorwatch.operators.readings import (
    validate_limit,
    filter_outliers,
    filter_time_range,
)
from floorwatch.operators.runs import find_runs
from floorwatch.operators.summaries import aggregate_to_rows


def verdict_counts(
    normal_col: str = "normal",
    outliers_col: str = "outliers",
    unscored_col: str = "unscored",
) -> list[Column]:
    """Return aggregates counting false, true and null `is_outlier` values, with the given names."""
    is_outlier = F.col("is_outlier")
    return [
        F.count_if(~is_outlier).alias(normal_col),
        F.count_if(is_outlier).alias(outliers_col),
        F.count_if(is_outlier.isNull()).alias(unscored_col),
    ]


def latest_anomalies(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest outliers overall, ranked by `position` with ties broken by station."""
    sort_order = [F.desc("record_time"), "station_id"]
    latest_df = (
        filter_outliers(readings).orderBy(*sort_order).limit(validate_limit(limit))
    )
    return latest_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def latest_anomalies_per_station(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest outliers per station. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy("station_id").orderBy(F.desc("record_time"))
    position = F.row_number().over(window).alias("position")
    ranked_df = filter_outliers(readings).select(position, "*")
    return ranked_df.filter(F.col("position") <= validate_limit(limit))


def outliers_count(
    readings: DataFrame, time_ranges: Sequence[str], now: datetime
) -> DataFrame:
    """Count outliers in each time range ending at `now`, in a single scan of the longest range."""
    recent_df = filter_time_range(readings, max(time_ranges, key=parse_time_range), now)
    counts = []
    for time_range in time_ranges:
        start = shift_time(timestamp_literal(now), -parse_time_range(time_range))
        count = F.count_if(F.col("record_time") >= start)
        counts.append({"time_range": F.lit(time_range), "outliers_count": count})
    return aggregate_to_rows(filter_outliers(recent_df), counts)


def outlier_summary(readings: DataFrame) -> DataFrame:
    """Return one row with prediction counts, percentages of scored rows, and a summary string."""
    scored_count = F.col("normal_count") + F.col("outlier_count")
    percentages = {
        f"{kind}_percent": F.bround(
            F.try_divide(100.0 * F.col(f"{kind}_count"), scored_count), 2
        )
        for kind in ("normal", "outlier")
    }
    summary = F.format_string(
        "Normal Datapoints (%s%%): %d - Outliers (%s%%): %d",
        "normal_percent",
        "normal_count",
        "outlier_percent",
        "outlier_count",
    )
    return (
        readings.agg(*verdict_counts("normal_count", "outlier_count", "unscored_count"))
        .withColumns(percentages)
        .withColumn("summary", F.when(scored_count > 0, summary))
    )


def with_outlier_recency(readings: DataFrame) -> DataFrame:
    """Add `recency`, scaled from 0 (oldest outlier) to 1 (newest) and null for other rows."""
    micros = F.unix_micros("record_time")
    span_df = filter_outliers(readings).agg(
        F.min(micros), F.max(micros) - F.min(micros)
    )
    min_micros, span_micros = span_df.first()
    recency = (micros - min_micros) / span_micros if span_micros else F.lit(0.0)
    return readings.withColumn("recency", F.when(F.col("is_outlier"), recency))


def anomaly_episodes(readings: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Return runs of consecutive outliers per station.

    A run ends at a normal reading or a gap longer than `max_gap_seconds`.
    """
    scored_df = readings.filter("is_outlier IS NOT NULL")
    runs = find_runs(
        scored_df,
        ["station_id"],
        "record_time",
        F.col("is_outlier"),
        max_gap_seconds,
        keep="state",
    )
    return runs.selectExpr("station_id", "started_at", "ended_at", "length AS readings")
