"""Queries on metric time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorwatch.functions.labels import label, label_matches
from floorwatch.operators import series
from floorwatch.queries.inputs import AS_OF, AS_OF_LITERAL, metric_samples

# Shared CTEs: samples by series, deduplicated finite points, counter deltas, points exploded to steps
# with a five-minute lookback, and each series' latest value and one- and five-minute rates per step.
SERIES_VIEWS = """
WITH samples AS (
    SELECT metric, ts, value,
           list_sort([e FOR e IN map_entries(labels) IF e.value <> '']) AS entries,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries], ','), '')
               AS series_labels,
           coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance,
           coalesce(labels['topic'], '') AS topic, map_from_entries(entries) AS tags
    FROM metric_samples
), points AS (
    SELECT * REPLACE (max(value) AS value) FROM samples WHERE isfinite(value) GROUP BY ALL
), growths AS (
    SELECT *, lag(ts) OVER series AS ts_before, value < lag(value) OVER series AS reset,
           if(reset, value, value - lag(value) OVER series) AS growth
    FROM points WINDOW series AS (PARTITION BY metric, entries ORDER BY ts)
), covered AS (
    SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND)
              + to_minutes(unnest([1, 2, 3, 4, 5])) AS step_time
    FROM growths
), gauges AS (
    SELECT metric, entries, series_labels, job, instance, topic, tags, step_time,
           max(ts) AS sample_time, arg_max(value, ts) AS value
    FROM covered GROUP BY ALL
), rates AS (
    SELECT metric, entries, series_labels, job, instance, topic, tags, step_time, minutes,
           1e6 * sum(growth) / sum(epoch_us(ts) - epoch_us(ts_before)) AS rate,
           arg_max(1e6 * growth / (epoch_us(ts) - epoch_us(ts_before)), ts) AS instant_rate
    FROM (SELECT *, unnest([1, 5]) AS minutes FROM covered)
    WHERE ts_before > step_time - to_minutes(minutes) GROUP BY ALL
)"""


def select_series(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's raw message counts for the sensor and alert topics on brokers 1 and 3."""
    matchers = (
        label("partition") == "",
        label("topic") != "",
        label_matches("topic", "sensor-.*|alert"),
        label_matches("instance", "broker-[13].*"),
    )
    samples_df = metric_samples(spark, data_dir)
    start_time = now - timedelta(hours=1)
    selected_df = series.select_series(
        samples_df, "messages_in_total", matchers, start_time, now
    )
    return series.show_labels(selected_df).drop("metric")


SELECT_SERIES_SQL = f"""{SERIES_VIEWS}
SELECT series_labels, ts, value FROM samples
WHERE metric = 'messages_in_total'
  AND ts BETWEEN {AS_OF_LITERAL} - INTERVAL 1 HOUR AND {AS_OF_LITERAL}
  AND tags['partition'] IS NULL AND regexp_full_match(topic, 'sensor-.*|alert')
  AND regexp_full_match(instance, 'broker-[13].*')
"""


def sample_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one-minute steps, forward-filling for up to five minutes."""
    return series.show_labels(series.sample_gauges(metric_samples(spark, data_dir)))


SAMPLE_GAUGES_SQL = f"""{SERIES_VIEWS}
SELECT metric, series_labels, step_time, sample_time, value FROM gauges
"""


def aggregate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's per-minute count, sum and average across instances."""
    gauges_df = series.sample_gauges(
        metric_samples(spark, data_dir).filter(~series.is_counter())
    )
    return series.show_labels(
        series.aggregate_series(gauges_df, ["instance"]), "group_labels"
    )


AGGREGATE_SERIES_SQL = f"""{SERIES_VIEWS}
SELECT metric,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries IF e.key <> 'instance'],
                                ','), '') AS group_labels,
       step_time, count(*) AS series_count, sum(value) AS total, avg(value) AS average
FROM gauges WHERE NOT ends_with(metric, '_total') GROUP BY ALL
"""


def counter_rates(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Compute each counter's windowed and instant rates at every minute, accounting for resets."""
    counters_df = metric_samples(spark, data_dir).filter(series.is_counter())
    return series.show_labels(series.counter_rates(counters_df, window_minutes))


COUNTER_RATES_SQL = f"""{SERIES_VIEWS}
SELECT metric, series_labels, step_time, rate, instant_rate
FROM rates WHERE minutes = 5 AND ends_with(metric, '_total')
"""


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's total increase and reset count over the whole period."""
    counters_df = metric_samples(spark, data_dir).filter(series.is_counter())
    return series.show_labels(series.counter_increase(counters_df))


COUNTER_INCREASE_SQL = f"""{SERIES_VIEWS}
SELECT metric, series_labels, count(*) AS samples, count(*) FILTER (reset) AS resets,
       coalesce(sum(growth), 0) AS increase
FROM growths WHERE ends_with(metric, '_total') GROUP BY metric, entries, series_labels
"""


def reduce_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each series to its last, last non-null, minimum, maximum and total values."""
    return series.show_labels(series.reduce_series(metric_samples(spark, data_dir)))


REDUCE_SERIES_SQL = f"""{SERIES_VIEWS}
SELECT metric, series_labels, count(*) AS points, last(value ORDER BY ts) AS last_point,
       arg_max(value, ts) AS last_non_null, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS total
FROM (SELECT metric, entries, series_labels, ts, max(value) FILTER (isfinite(value)) AS value
      FROM samples GROUP BY ALL)
GROUP BY metric, entries, series_labels
"""


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values per metric and label, for the dashboard's selectors."""
    return series.label_values(metric_samples(spark, data_dir))


LABEL_VALUES_SQL = f"""{SERIES_VIEWS}
SELECT metric, entry.key AS label_name, entry.value AS label_value,
       count(DISTINCT entries) AS series_count
FROM (SELECT metric, entries, unnest(entries) AS entry FROM samples) GROUP BY ALL
"""


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a target could not be scraped."""
    return series.show_labels(series.target_outages(metric_samples(spark, data_dir)))


TARGET_OUTAGES_SQL = f"""{SERIES_VIEWS}
SELECT series_labels, min(ts) AS down_from, recovered_at, count(*) AS failed_scrapes
FROM (SELECT *, min(if(value = 0, NULL, ts)) OVER (PARTITION BY entries ORDER BY ts DESC)
                    AS recovered_at
      FROM points WHERE metric = 'up')
WHERE value = 0 GROUP BY entries, series_labels, recovered_at
"""
