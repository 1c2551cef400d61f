"""Queries on stored outlier predictions and the API request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators import outliers, requests
from floorwatch.queries.inputs import AS_OF, AS_OF_LITERAL, read_stored_readings
from floorwatch.sources.dataset import read_table


def latest_anomalies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest outliers across all stations."""
    return outliers.latest_anomalies(read_stored_readings(spark, data_dir), limit)


LATEST_ANOMALIES_SQL = """
SELECT (row_number() OVER (ORDER BY record_time DESC, station_id))::INT AS position, *
FROM scored_readings WHERE is_outlier QUALIFY position <= 10
"""


def latest_anomalies_per_station(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the latest outliers for each station."""
    return outliers.latest_anomalies_per_station(
        read_stored_readings(spark, data_dir), limit
    )


LATEST_ANOMALIES_PER_STATION_SQL = """
SELECT (row_number() OVER (PARTITION BY station_id ORDER BY record_time DESC))::INT AS position, *
FROM scored_readings WHERE is_outlier QUALIFY position <= 5
"""


def outliers_count(
    spark: SparkSession,
    data_dir: str,
    time_ranges: str = "5m,1h,4h,1d,30d",
    now: datetime = AS_OF,
) -> DataFrame:
    """Count the outliers in each of the comma-separated time ranges."""
    return outliers.outliers_count(
        read_stored_readings(spark, data_dir), time_ranges.split(","), now
    )


OUTLIERS_COUNT_SQL = f"""
SELECT time_range,
       (SELECT count(*) FROM scored_readings
        WHERE is_outlier AND record_time <= {AS_OF_LITERAL}
          AND record_time >= {AS_OF_LITERAL} - to_minutes(minutes)) AS outliers_count
FROM (VALUES ('5m', 5), ('1h', 60), ('4h', 240), ('1d', 1440), ('30d', 43200))
    AS ranges(time_range, minutes)
"""


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of normal and outlier readings, with a summary string."""
    return outliers.outlier_summary(read_stored_readings(spark, data_dir))


OUTLIER_SUMMARY_SQL = """
SELECT count(*) FILTER (NOT is_outlier) AS normal_count,
       count(*) FILTER (is_outlier) AS outlier_count,
       count(*) FILTER (is_outlier IS NULL) AS unscored_count,
       round_even(1e4 * normal_count / nullif(count(is_outlier), 0), 0) / 100 AS normal_percent,
       round_even(1e4 * outlier_count / nullif(count(is_outlier), 0), 0) / 100 AS outlier_percent,
       'Normal Datapoints (' || normal_percent || '%): ' || normal_count
           || ' - Outliers (' || outlier_percent || '%): ' || outlier_count AS summary
FROM scored_readings
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's consecutive outliers into episodes, so a malfunction alerts only once."""
    return outliers.anomaly_episodes(read_stored_readings(spark, data_dir))


ANOMALY_EPISODES_SQL = """
WITH judged AS (
    SELECT *, lag(is_outlier) OVER station
              AND record_time <= lag(record_time) OVER station + INTERVAL 60 SECOND AS continues
    FROM scored_readings WHERE is_outlier IS NOT NULL
    WINDOW station AS (PARTITION BY station_id ORDER BY record_time)
), episodes AS (
    SELECT *, max(if(continues, NULL, record_time))
                  OVER (PARTITION BY station_id ORDER BY record_time) AS started_at
    FROM judged WHERE is_outlier
)
SELECT station_id, started_at, max(record_time) AS ended_at, count(*) AS readings
FROM episodes GROUP BY ALL
"""


def outliers_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged outlier-count request over its time range, as of its arrival time."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.outliers_count_requests(
        requests_df, read_stored_readings(spark, data_dir)
    )


OUTLIERS_COUNT_REQUESTS_SQL = """
WITH asked AS (
    SELECT DISTINCT request_id, received_at, argument AS time_range,
           CASE WHEN regexp_full_match(argument, '[0-9]{1,5}[mhd]') THEN
               argument[:-2]::BIGINT * [1, 60, 1440][strpos('mhd', argument[-1])] END AS minutes
    FROM api_requests WHERE route = 'outliers_count'
)
SELECT request_id, time_range, if(minutes IS NULL, NULL, count(record_time)) AS outliers_count
FROM asked LEFT JOIN (FROM scored_readings WHERE is_outlier)
    ON record_time BETWEEN received_at - to_minutes(minutes) AND received_at
GROUP BY request_id, time_range, minutes
"""


def latest_anomalies_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer to every logged latest-anomalies request, as of the moment it came in."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.latest_anomalies_requests(
        requests_df, read_stored_readings(spark, data_dir)
    )


LATEST_ANOMALIES_REQUESTS_SQL = """
WITH asked AS (
    SELECT DISTINCT request_id, received_at, coalesce(argument, '10') AS wanted
    FROM api_requests WHERE route = 'latest_anomalies' AND regexp_full_match(wanted, '[0-9]{1,4}')
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY record_time DESC, station_id))::INT
           AS position,
       station_id, record_time
FROM asked JOIN scored_readings ON is_outlier AND record_time <= received_at
QUALIFY position <= wanted::INT
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests by route, day and error type."""
    return requests.request_outcomes(read_table(spark, data_dir, "api_requests"))
