"""Selecting, ordering and counting stored readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import (
    SECOND,
    floor_time,
    timestamp_literal,
    parse_time_range,
    shift_time,
    utc_date,
)
from floorwatch.functions.values import is_finite, outlier_label
from floorwatch.operators.ordering import with_row_number
from floorwatch.schemas import FEATURES, READING_KEY


def select_features(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the `keep` columns, then the features in the given order, cast to double."""
    return readings.select(
        *keep, *(F.col(feature).cast("double") for feature in features)
    )


def unpivot_features(
    readings: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite feature values into rows of the `keep` columns, `feature` and `value`."""
    unpivoted_df = select_features(readings, features, keep).unpivot(
        list(keep), list(features), "feature", "value"
    )
    return unpivoted_df.filter(is_finite("value"))


def filter_outliers(readings: DataFrame, is_outlier: bool = True) -> DataFrame:
    """Return outliers, or normal readings if `is_outlier` is false. Unscored rows are excluded."""
    return readings.filter(F.col("is_outlier") == is_outlier)


def filter_station(readings: DataFrame, station_id: str) -> DataFrame:
    """Filter readings to one station. The match is case- and whitespace-sensitive."""
    return readings.filter(F.col("station_id") == station_id)


def filter_period(
    readings: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    """Return readings between `start` and `end` inclusive, pruning other date partitions."""
    converters = {"record_time": lambda ts: ts}
    if "record_date" in readings.columns:
        converters["record_date"] = utc_date
    for name, convert in converters.items():
        if start is not None:
            readings = readings.filter(F.col(name) >= convert(start))
        if end is not None:
            readings = readings.filter(F.col(name) <= convert(end))
    return readings


def filter_time_range(readings: DataFrame, time_range: str, now: datetime) -> DataFrame:
    """Return readings in the last `time_range` (e.g. '5m', '4h', '30d'), bounds inclusive."""
    end = timestamp_literal(now)
    return filter_period(readings, shift_time(end, -parse_time_range(time_range)), end)


def label_predictions(readings: DataFrame) -> DataFrame:
    """Add a human-readable `label` for the outlier prediction."""
    return readings.withColumn("label", outlier_label(F.col("is_outlier")))


def get_latest_record_time(readings: DataFrame) -> Column:
    """Return the latest `record_time`, or null, as a literal to allow predicate pushdown."""
    micros = readings.agg(F.unix_micros(F.max("record_time"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def baseline_cutoff(baseline: DataFrame, exact: bool = False) -> Column:
    """Return the cutoff for new readings: the latest baseline timestamp, floored to the second.

    With flooring, readings within the baseline's last second can count as new. Set `exact` to
    disable it.
    """
    latest_time = get_latest_record_time(baseline)
    return latest_time if exact else floor_time(latest_time, SECOND)


def readings_after_baseline(
    readings: DataFrame, baseline: DataFrame, exact: bool = False
) -> DataFrame:
    """Return readings strictly after the baseline's `cutoff`, or no rows for an empty baseline."""
    cutoff = baseline_cutoff(baseline, exact)
    new_readings = filter_period(readings, cutoff, None).filter(
        F.col("record_time") > cutoff
    )
    return new_readings.withColumn("cutoff", cutoff)


def count_readings(readings: DataFrame) -> DataFrame:
    """Return a single row with the number of readings."""
    return readings.agg(F.count("*").alias("readings"))


def count_by_station(readings: DataFrame, station_id: str | None = None) -> DataFrame:
    """Count readings per station, or for `station_id` only, alongside the table's total count."""
    filtered_df = (
        readings if station_id is None else filter_station(readings, station_id)
    )
    counts = filtered_df.groupBy("station_id").agg(F.count("*").alias("readings"))
    return counts.withColumn("total_readings", count_readings(readings).scalar())


def readings_timeline(readings: DataFrame, ascending: bool = True) -> DataFrame:
    """Add a `position` row number ordered by time, with ties broken by station."""
    micros = F.unix_micros("record_time")
    keyed_df = readings.withColumn("_time", micros if ascending else -micros)
    return with_row_number(keyed_df, ["_time", "station_id"]).drop("_time")


def station_history(readings: DataFrame, station_id: str) -> DataFrame:
    """Return one station's readings, with `position` 1 for the latest."""
    return readings_timeline(filter_station(readings, station_id), ascending=False)


def preview(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary readings without a full scan."""
    return readings.limit(validate_limit(limit))


def validate_limit(limit: int) -> int:
    """Return the row limit, raising `ValueError` if it is negative."""
    if limit < 0:
        raise ValueError(f"a limit must not be negative, got {limit}")
    return limit


def get_key_columns(readings: DataFrame) -> list[str]:
    """Return the unique key columns. Streamed readings can share a timestamp but not an offset."""
    return [name for name in (*READING_KEY, "msg_offset") if name in readings.columns]
