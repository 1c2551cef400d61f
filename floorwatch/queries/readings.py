"""Queries on the stored readings and their stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators import readings, stations, trailing
from floorwatch.queries.inputs import (
    AS_OF,
    AS_OF_LITERAL,
    BASELINE_CUTOFF_SQL,
    USABLE_READING_SQL,
    read_snapshot_and_new_readings,
    read_stored_readings,
)
from floorwatch.schemas import FEATURES, READING_KEY

DEFAULT_STATION = "station_5eed0c0de"


def readings_in_time_range(
    spark: SparkSession, data_dir: str, time_range: str = "1d", now: datetime = AS_OF
) -> DataFrame:
    """Return the scored readings in a recent time range, labelled Outlier or Normal."""
    recent_df = readings.filter_time_range(
        read_stored_readings(spark, data_dir), time_range, now
    )
    labelled_df = readings.label_predictions(recent_df.filter("is_outlier IS NOT NULL"))
    return labelled_df.select(*READING_KEY, *FEATURES, "label")


READINGS_IN_TIME_RANGE_SQL = f"""
SELECT * EXCLUDE (is_outlier, model_id), if(is_outlier, 'Outlier', 'Normal') AS label
FROM scored_readings
WHERE is_outlier IS NOT NULL
  AND record_time BETWEEN {AS_OF_LITERAL} - INTERVAL 24 HOUR AND {AS_OF_LITERAL}
"""


def readings_after_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings newer than the training snapshot, as used by the drift check."""
    return read_snapshot_and_new_readings(spark, data_dir)[1]


READINGS_AFTER_BASELINE_SQL = f"""
SELECT *, {BASELINE_CUTOFF_SQL} AS cutoff FROM scored_readings WHERE record_time > {BASELINE_CUTOFF_SQL}
"""


def count_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per station and in total."""
    return readings.count_by_station(read_stored_readings(spark, data_dir))


COUNT_BY_STATION_SQL = """
SELECT station_id, count(*) AS readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM scored_readings GROUP BY station_id
"""


def readings_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with a global row number in chronological order."""
    return readings.readings_timeline(read_stored_readings(spark, data_dir))


READINGS_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY record_time, station_id) AS position, * FROM scored_readings
"""


def station_history(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return all readings for one station, numbered newest first."""
    return readings.station_history(read_stored_readings(spark, data_dir), station_id)


STATION_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY record_time DESC) AS position, *
FROM scored_readings WHERE station_id = '{DEFAULT_STATION}'
"""


def preview_readings(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary readings to confirm that the table is being populated."""
    return readings.preview(read_stored_readings(spark, data_dir), limit)


def weighted_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the recency-weighted mean of its station's previous 300 readings."""
    readings_df = read_stored_readings(spark, data_dir).select(*READING_KEY, *FEATURES)
    return trailing.weighted_trailing_mean(readings_df).drop(*FEATURES)


WEIGHTED_TRAILING_MEAN_SQL = f"""
WITH histories AS (
    SELECT station_id, record_time, [humidity, noise_level, temperature] AS x,
           list([humidity, noise_level, temperature]) OVER (
               PARTITION BY station_id ORDER BY record_time
               ROWS BETWEEN 300 PRECEDING AND 1 PRECEDING) AS past
    FROM scored_readings WHERE {USABLE_READING_SQL}
), weighted AS (
    SELECT *, [1 + 0.5 * i / greatest(len(past) - 1, 1) FOR i IN range(len(past))] AS weights
    FROM histories
), means AS (
    SELECT *, [coalesce(list_sum([past[i][f] * w FOR w, i IN weights]) / list_sum(weights),
                        [60, 50, 25][f]) FOR f IN [1, 2, 3]] AS mean
    FROM weighted
), residuals AS (
    SELECT *, [if(abs(x[f] - m) < 1e-9, 0, x[f] - m) FOR m, f IN mean] AS residual FROM means
)
SELECT station_id, record_time,
       mean[1] AS humidity_mean, residual[1] AS humidity_residual,
       mean[2] AS noise_level_mean, residual[2] AS noise_level_residual,
       mean[3] AS temperature_mean, residual[3] AS temperature_residual
FROM residuals
"""


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in each station's readings."""
    return stations.station_silences(read_stored_readings(spark, data_dir))


STATION_SILENCES_SQL = """
SELECT station_id, record_time AS silent_from,
       lead(record_time) OVER (PARTITION BY station_id ORDER BY record_time) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(record_time) OVER ())) - epoch_us(record_time)) / 1e6
           AS silent_seconds
FROM scored_readings QUALIFY silent_seconds > 60
"""


def sensor_faults(spark: SparkSession, data_dir: str, at_least: int = 10) -> DataFrame:
    """Find runs of consecutive readings in which a sensor's value was stuck or missing."""
    return stations.sensor_faults(read_stored_readings(spark, data_dir), at_least)


SENSOR_FAULTS_SQL = f"""
WITH sensors AS (
    SELECT station_id, feature, record_time, if(isfinite(raw), raw, NULL) AS value
    FROM scored_readings UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(FEATURES)}))
), runs AS (
    SELECT *, lead(record_time) OVER sensor AS next_time,
           row_number() OVER sensor - row_number() OVER same_value AS run
    FROM sensors
    WINDOW sensor AS (PARTITION BY station_id, feature ORDER BY record_time),
           same_value AS (PARTITION BY station_id, feature, value ORDER BY record_time)
)
SELECT station_id, feature, if(value IS NULL, 'dead', 'stuck') AS fault, value,
       min(record_time) AS started_at, max(record_time) AS ended_at,
       last(next_time ORDER BY record_time) AS recovered_at, count(*) AS readings
FROM runs GROUP BY station_id, feature, value, run HAVING count(*) >= 10
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and missing-value counts per station and feature."""
    return stations.approx_feature_quantiles(read_stored_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of daily active, daily anomalous and weekly active stations."""
    return stations.approx_active_stations(read_stored_readings(spark, data_dir))
