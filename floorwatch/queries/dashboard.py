"""Queries for the monitoring dashboard."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators import panels, views
from floorwatch.plans import dashboard
from floorwatch.queries.inputs import AS_OF, AS_OF_LITERAL, metric_samples
from floorwatch.queries.series import SERIES_VIEWS
from floorwatch.sources.dataset import read_table
from floorwatch.sources.scratch import create_scratch_folder


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and write all dashboard panels in one run, and return their data points."""
    location = create_scratch_folder(spark, "dashboard")
    dashboard.dashboard_refresh(metric_samples(spark, data_dir), location)
    return dashboard.read_dashboard(spark, location)


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    job: str = "broker-.*",
    instance: str = "broker-[13].*",
    topic: str = "sensor-.*",
    start: datetime = AS_OF - timedelta(hours=1),
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the last, min and max value per series for selected clusters, brokers and topics."""
    samples = metric_samples(spark, data_dir).union(
        read_table(spark, data_dir, "broker_samples")
    )
    definitions = read_table(spark, data_dir, "dashboard_panels")
    filters = {"job": job, "instance": instance, "topic": topic}
    return views.summarize_curves(
        views.dashboard_curves(samples, definitions, filters, start, end)
    )


DASHBOARD_VIEW_SQL = f"""
WITH points AS (
    SELECT regexp_replace(metric, '^driver_[0-9]+_', 'driver_') AS name, ts, max(value) AS value,
           map_from_entries(list_sort([e FOR e IN map_entries(labels) IF e.value <> ''])) AS tags
    FROM (FROM metric_samples UNION ALL BY NAME FROM broker_samples)
    WHERE isfinite(value) GROUP BY ALL
), selected AS (
    SELECT panel, measure, name, tags, ts, value, step_time,
           if(value < lag(value) OVER w, value, value - lag(value) OVER w) AS growth,
           (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS pause
    FROM dashboard_panels JOIN points ON name IN (metric, divisor_metric)
    JOIN (SELECT {AS_OF_LITERAL} - to_minutes(range) AS step_time FROM range(61))
        ON ts <= step_time AND ts > step_time - to_seconds(window_seconds)
    WHERE len([m FOR m IN matchers IF (coalesce(tags[m.label], '') = m.value) <> m.equal]) = 0
      AND len([s FOR s IN selectors IF NOT regexp_full_match(coalesce(tags[s], ''), CASE s
          WHEN 'job' THEN 'broker-.*' WHEN 'topic' THEN 'sensor-.*' ELSE 'broker-[13].*' END)]) = 0
    WINDOW w AS (PARTITION BY panel, measure, name, tags, step_time ORDER BY ts)
), results AS (
    SELECT panel, measure, name, tags, step_time, CASE any_value(kind)
        WHEN 'latest' THEN arg_max(value, ts) WHEN 'increase' THEN sum(growth)
        WHEN 'rate' THEN sum(growth) / sum(pause) ELSE arg_max(growth / pause, ts) END AS result
    FROM selected JOIN dashboard_panels USING (panel, measure) GROUP BY ALL
), combined AS (
    SELECT panel, measure, name, step_time, coalesce(tags['job'], '') AS job,
           coalesce(array_to_string([coalesce(tags[l], '') FOR l IN legend_labels], ','), '')
               AS legend,
           CASE any_value(combine) WHEN 'sum' THEN sum(result) WHEN 'mean' THEN avg(result)
                ELSE count(*) END AS x
    FROM results JOIN dashboard_panels USING (panel, measure)
    WHERE result <= coalesce(at_most, 'infinity') GROUP BY ALL
), curves AS (
    SELECT panel, job, legend, measure, step_time, band_names, band_limits,
           any_value(shift) + any_value(factor) * (max(x) FILTER (name = metric) / if(
               any_value(divisor_metric) IS NULL, 1,
               nullif(max(x) FILTER (name = divisor_metric), 0))) AS value
    FROM combined JOIN dashboard_panels USING (panel, measure) GROUP BY ALL
)
SELECT panel, job, legend, measure, count(*) AS points, max(step_time) AS last_step,
       arg_max(value, step_time) AS last_value, min(value) AS min_value, max(value) AS max_value,
       arg_max(band_names[1 + len([l FOR l IN band_limits IF l <= value])], step_time) AS band
FROM curves WHERE value IS NOT NULL GROUP BY ALL
"""


def cluster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's broker, controller, topic and partition counts and bands by minute."""
    return panels.cluster_health(metric_samples(spark, data_dir))


CLUSTER_HEALTH_SQL = f"""{SERIES_VIEWS}
SELECT job, step_time, count(*) FILTER (metric = 'broker_leader_count') AS brokers_online,
       sum(value) FILTER (metric = 'controller_active') AS active_controllers,
       sum(value) FILTER (metric = 'controller_topic_count') AS topics,
       sum(value) FILTER (metric = 'broker_partition_count') AS online_partitions,
       sum(value) FILTER (metric = 'broker_under_replicated') AS under_replicated,
       sum(value) FILTER (metric = 'controller_offline_partitions') AS offline_partitions,
       CASE WHEN brokers_online < 2 THEN 'red' WHEN brokers_online = 2 THEN 'amber'
            ELSE 'green' END AS broker_band,
       CASE WHEN under_replicated < 1 THEN 'green' WHEN under_replicated < 5 THEN 'amber'
            WHEN under_replicated >= 5 THEN 'red' END AS replication_band
FROM gauges
WHERE metric IN ('broker_leader_count', 'broker_partition_count', 'broker_under_replicated',
                 'controller_active', 'controller_topic_count', 'controller_offline_partitions')
GROUP BY job, step_time
"""


def controller_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's role in its cluster (controller or follower) by minute."""
    return panels.controller_roles(metric_samples(spark, data_dir))


CONTROLLER_ROLES_SQL = f"""{SERIES_VIEWS}
SELECT job, instance, step_time, max(value) AS active,
       if(max(value) >= 1, 'controller', 'follower') AS role
FROM gauges WHERE metric = 'controller_active' GROUP BY ALL
"""


def broker_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's leader count, leader percentage and unreplicated partition count."""
    return panels.broker_leadership(metric_samples(spark, data_dir))


BROKER_LEADERSHIP_SQL = f"""{SERIES_VIEWS}
SELECT job, instance, step_time, sum(value) FILTER (metric = 'broker_leader_count') AS leaders,
       sum(value) FILTER (metric = 'broker_partition_count') AS partition_count,
       100 * leaders / nullif(partition_count, 0) AS leader_percent,
       (sum((value <= 1)::INT) FILTER (metric = 'partition_replicas'))::BIGINT AS unreplicated
FROM gauges WHERE metric IN ('broker_leader_count', 'broker_partition_count', 'partition_replicas')
GROUP BY job, instance, step_time
"""


def partition_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica count and disk usage per broker and topic partition by minute."""
    return panels.partition_replicas(metric_samples(spark, data_dir))


PARTITION_REPLICAS_SQL = f"""{SERIES_VIEWS}
SELECT job, instance, topic, coalesce(tags['partition'], '') AS partition, step_time,
       sum(value) FILTER (metric = 'partition_replicas') AS replicas,
       sum(value) FILTER (metric = 'log_size_bytes') AS log_size_bytes
FROM gauges WHERE metric IN ('partition_replicas', 'log_size_bytes') GROUP BY ALL
"""


def cluster_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's total messages received and latest message rate."""
    return panels.cluster_message_totals(metric_samples(spark, data_dir))


CLUSTER_MESSAGE_TOTALS_SQL = f"""{SERIES_VIEWS}, totals AS (
    SELECT job, coalesce(sum(growth), 0) AS messages
    FROM growths WHERE metric = 'messages_in_total' AND topic = '' GROUP BY job
), latest AS (
    SELECT job, step_time AS last_step, sum(rate) AS last_rate
    FROM rates WHERE metric = 'messages_in_total' AND topic = '' AND minutes = 1
    GROUP BY job, step_time QUALIFY step_time = max(step_time) OVER (PARTITION BY job)
)
FROM totals LEFT JOIN latest USING (job)
"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages, bytes and produce requests per second for each topic."""
    return panels.topic_throughput(metric_samples(spark, data_dir))


TOPIC_THROUGHPUT_SQL = f"""{SERIES_VIEWS}
SELECT job, topic, step_time, sum(rate) FILTER (metric = 'messages_in_total') AS messages_in,
       sum(rate) FILTER (metric = 'bytes_in_total') AS bytes_in,
       sum(rate) FILTER (metric = 'bytes_out_total') AS bytes_out,
       sum(rate) FILTER (metric = 'produce_requests_total') AS produce_requests
FROM rates WHERE minutes = 1 AND topic <> '' GROUP BY job, topic, step_time
HAVING coalesce(messages_in, bytes_in, bytes_out, produce_requests) IS NOT NULL
"""


def broker_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last, min and max byte and request rates for each broker."""
    return panels.broker_traffic(metric_samples(spark, data_dir))


BROKER_TRAFFIC_SQL = f"""{SERIES_VIEWS}, curves AS (
    SELECT job, instance, step_time, sum(rate) AS rate,
           CASE WHEN metric IN ('bytes_in_total', 'bytes_out_total') AND topic <> ''
                THEN replace(metric, '_total', '')
                WHEN metric = 'requests_total' AND tags['request'] IN {panels.REQUEST_KINDS}
                THEN tags['request'] END AS panel
    FROM rates WHERE minutes = 1 GROUP BY ALL
)
SELECT job, instance, panel, count(*) AS points, arg_max(rate, step_time) AS last_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM curves WHERE panel IS NOT NULL GROUP BY ALL
"""


def request_latency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean p99 request latency per broker and per cluster, with threshold bands."""
    return panels.request_latency_bands(metric_samples(spark, data_dir))


REQUEST_LATENCY_BANDS_SQL = f"""{SERIES_VIEWS}
SELECT job, request, if(instance IS NULL, 'cluster', 'broker') AS scope,
       coalesce(instance, '') AS instance, step_time, avg(value) AS latency_ms,
       CASE WHEN latency_ms >= 800 THEN 'red'
            WHEN latency_ms >= CASE request WHEN 'Produce' THEN 500 WHEN 'FetchConsumer' THEN 600
                                            ELSE 599 END THEN 'amber'
            ELSE 'green' END AS band
FROM (SELECT *, tags['request'] AS request FROM gauges)
WHERE metric = 'request_time_ms' AND tags['quantile'] = '0.99' AND request IN {panels.REQUEST_KINDS}
GROUP BY job, request, step_time, ROLLUP (instance)
"""


def broker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's network and request thread utilization, with threshold bands."""
    return panels.broker_utilization(metric_samples(spark, data_dir))


BROKER_UTILIZATION_SQL = f"""{SERIES_VIEWS}, pools AS (
    SELECT job, instance, 'network' AS pool, step_time, avg(100 - 100 * value) AS busy_percent
    FROM gauges WHERE metric = 'network_idle_ratio' GROUP BY ALL
    UNION ALL
    SELECT job, instance, 'handler', step_time, avg(100 - rate / 1e7)
    FROM rates WHERE metric = 'handler_idle_ns_total' AND minutes = 1 GROUP BY ALL
)
SELECT *, CASE WHEN busy_percent < 80 THEN 'green' WHEN busy_percent < 90 THEN 'amber'
               ELSE 'red' END AS band
FROM pools
"""


def broker_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's instantaneous failure, replica change and leader election rates."""
    return panels.broker_failure_rates(metric_samples(spark, data_dir))


BROKER_FAILURE_RATES_SQL = f"""{SERIES_VIEWS}
SELECT metric, job, instance, step_time, sum(instant_rate) AS per_second
FROM rates WHERE minutes = 1 AND metric IN {panels.FAILURE_COUNTERS} GROUP BY ALL
"""


def topic_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's instantaneous rates of failed produce and fetch requests."""
    return panels.topic_failure_rates(metric_samples(spark, data_dir))


TOPIC_FAILURE_RATES_SQL = f"""{SERIES_VIEWS}
SELECT job, topic, step_time,
       sum(instant_rate) FILTER (metric = 'failed_produce_total') AS failed_produce,
       sum(instant_rate) FILTER (metric = 'failed_fetch_total') AS failed_fetch
FROM rates WHERE minutes = 1 AND topic <> '' AND metric IN {panels.FAILED_REQUEST_COUNTERS}
GROUP BY ALL
"""


def purgatory_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of produce and fetch requests in each broker's purgatory by minute."""
    return panels.purgatory_backlog(metric_samples(spark, data_dir))


PURGATORY_BACKLOG_SQL = f"""{SERIES_VIEWS}
SELECT job, instance, coalesce(tags['operation'], '') AS operation, step_time, sum(value) AS waiting
FROM gauges WHERE metric = 'purgatory_size' GROUP BY ALL
"""


def jvm_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's thread count, memory usage, GC time and CPU usage by minute."""
    return panels.jvm_resource_usage(metric_samples(spark, data_dir))


JVM_RESOURCE_USAGE_SQL = f"""{SERIES_VIEWS}
SELECT job, instance, step_time, sum(value) FILTER (metric = 'jvm_threads') AS threads,
       sum(value) FILTER (metric = 'jvm_memory_used_bytes') AS memory_bytes,
       sum(rate) FILTER (metric = 'gc_seconds_total' AND minutes = 1) AS gc_share,
       sum(rate) FILTER (metric = 'cpu_seconds_total' AND minutes = 5) AS cpu_cores
FROM (FROM gauges UNION ALL BY NAME FROM rates) GROUP BY job, instance, step_time
HAVING coalesce(threads, memory_bytes, gc_share, cpu_cores) IS NOT NULL
"""


def broker_disk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cluster's brokers by log size on disk and by partition count."""
    return panels.broker_disk_ranking(metric_samples(spark, data_dir))


BROKER_DISK_RANKING_SQL = f"""{SERIES_VIEWS}
SELECT metric, job, step_time, instance, sum(value) AS total,
       (row_number() OVER (PARTITION BY metric, job, step_time ORDER BY total, instance))::INT
           AS position
FROM gauges WHERE metric IN ('log_size_bytes', 'broker_partition_count')
GROUP BY metric, job, step_time, instance
"""


def store_and_driver_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data store and scoring application metrics by minute, across restarts."""
    return panels.store_and_driver_panels(metric_samples(spark, data_dir))


STORE_AND_DRIVER_PANELS_SQL = f"""{SERIES_VIEWS}
SELECT regexp_replace(metric, '^driver_[0-9]+_', 'driver_') AS panel, job, instance, step_time,
       nullif(regexp_extract(metric, '^driver_([0-9]+)_.', 1), '') AS app_id, value
FROM gauges WHERE starts_with(metric, 'store_') OR app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, job, instance, step_time
                           ORDER BY sample_time DESC, value DESC, app_id DESC) = 1
"""
