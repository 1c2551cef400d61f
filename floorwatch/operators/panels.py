"""Tables for the monitoring dashboard, computed from metric samples.

The `job` label identifies a cluster and `instance` identifies a process within it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.labels import label, label_columns
from floorwatch.functions.values import is_finite, threshold_band
from floorwatch.operators.series import (
    average_series,
    count_series,
    counter_increase,
    counter_instant_rate,
    counter_rate,
    latest_at_steps,
    merge_series,
    metric_is,
    sample_gauges,
    series_ratio,
    sort_series,
    sum_series,
    utilization,
)

# Lower thresholds for each status band.
BROKERS_ONLINE_BANDS = ((2, "amber"), (3, "green"))
UNDER_REPLICATED_BANDS = ((1, "amber"), (5, "red"))
BUSY_PERCENT_BANDS = ((80, "amber"), (90, "red"))
AMBER_LATENCY_MS = {"Produce": 500, "FetchConsumer": 600, "FetchFollower": 599}
RED_LATENCY_MS = 800

REQUEST_KINDS = tuple(AMBER_LATENCY_MS)
FAILED_REQUEST_COUNTERS = ("failed_produce_total", "failed_fetch_total")
FAILURE_COUNTERS = (
    *FAILED_REQUEST_COUNTERS,
    "session_disconnects_total",
    "session_expiries_total",
    "replica_shrinks_total",
    "replica_expands_total",
    "leader_elections_total",
)
NANOSECONDS_PER_SECOND = 1e9
# The scoring application's metric names include its id, which changes on every restart.
APPLICATION_METRIC_PATTERN = r"(?s)\Adriver_([0-9]+)_(.+)\z"


def cluster_health(samples: DataFrame) -> DataFrame:
    """Return broker, controller, topic and partition counts and bands per cluster and minute."""
    metrics = {
        "active_controllers": "controller_active",
        "topics": "controller_topic_count",
        "online_partitions": "broker_partition_count",
        "under_replicated": "broker_under_replicated",
        "offline_partitions": "controller_offline_partitions",
    }
    gauges = sample_gauges(
        samples.filter(metric_is("broker_leader_count", *metrics.values()))
    )
    aggs = {"brokers_online": F.zeroifnull(count_series("broker_leader_count"))}
    aggs |= {name: sum_series(metric) for name, metric in metrics.items()}
    brokers = F.col("brokers_online")
    under_replicated = F.col("under_replicated")
    return merge_series(gauges, ["job"], aggs).withColumns(
        {
            "broker_band": threshold_band(brokers, "red", BROKERS_ONLINE_BANDS),
            "replication_band": threshold_band(
                under_replicated, "green", UNDER_REPLICATED_BANDS
            ),
        }
    )


def controller_roles(samples: DataFrame) -> DataFrame:
    """Return each broker's cluster role, 'controller' or 'follower', per minute."""
    gauges = sample_gauges(samples.filter(metric_is("controller_active")))
    role = threshold_band(F.col("active"), "follower", ((1, "controller"),))
    status_df = merge_series(gauges, ["job", "instance"], {"active": F.max("value")})
    return status_df.withColumn("role", role)


def broker_leadership(samples: DataFrame) -> DataFrame:
    """Return leader count, leader percentage and unreplicated partitions per broker and minute."""
    metrics = ("broker_leader_count", "broker_partition_count", "partition_replicas")
    leader_metric, partition_metric, replica_metric = metrics
    aggs = {
        "leaders": sum_series(leader_metric),
        "partition_count": sum_series(partition_metric),
        "leader_percent": series_ratio(leader_metric, partition_metric),
        "unreplicated": count_series(replica_metric, F.col("value") <= 1),
    }
    gauges = sample_gauges(samples.filter(metric_is(*metrics)))
    return merge_series(gauges, ["job", "instance"], aggs)


def partition_replicas(samples: DataFrame) -> DataFrame:
    """Return replica count and size on disk per broker, topic partition and minute."""
    metrics = {"replicas": "partition_replicas", "log_size_bytes": "log_size_bytes"}
    return merge_series(
        sample_gauges(samples.filter(metric_is(*metrics.values()))),
        ["job", "instance", "topic", "partition"],
        {name: sum_series(metric) for name, metric in metrics.items()},
    )


def cluster_message_totals(samples: DataFrame) -> DataFrame:
    """Return each cluster's total messages received across broker restarts and its latest rate."""
    message_samples = samples.filter(
        metric_is("messages_in_total") & (label("topic") == "")
    )
    totals_df = (
        counter_increase(message_samples)
        .groupBy(*label_columns("job"))
        .agg(F.sum("increase").alias("messages"))
    )
    latest_rate_df = (
        merge_series(counter_rate(message_samples), ["job"], {"rate": F.sum("value")})
        .groupBy("job")
        .agg(
            F.max("step_time").alias("last_step"),
            F.max_by("rate", "step_time").alias("last_rate"),
        )
    )
    return totals_df.join(latest_rate_df, "job", "left")


def topic_throughput(samples: DataFrame) -> DataFrame:
    """Return messages, bytes and produce requests per second by cluster, topic and minute."""
    names = ("messages_in", "bytes_in", "bytes_out", "produce_requests")
    counters = {name: f"{name}_total" for name in names}
    return merge_series(
        counter_rate(
            samples.filter(metric_is(*counters.values()) & (label("topic") != ""))
        ),
        ["job", "topic"],
        {name: sum_series(metric) for name, metric in counters.items()},
    )


def broker_traffic_curves(samples: DataFrame) -> DataFrame:
    """Return rates per broker, minute and `panel` (bytes in, bytes out or a request type)."""
    is_bytes = metric_is("bytes_in_total", "bytes_out_total") & (label("topic") != "")
    is_requests = metric_is("requests_total") & label("request").isin(*REQUEST_KINDS)
    panel = F.when(is_requests, label("request")).otherwise(
        F.replace("metric", F.lit("_total"))
    )
    return (
        counter_rate(samples.filter(is_bytes | is_requests))
        .groupBy(*label_columns("job", "instance"), panel.alias("panel"), "step_time")
        .agg(F.sum("value").alias("rate"))
    )


def broker_traffic(samples: DataFrame) -> DataFrame:
    """Return the latest, minimum and maximum rate of each `broker_traffic_curves` series."""
    return (
        broker_traffic_curves(samples)
        .groupBy("job", "instance", "panel")
        .agg(
            F.count("*").alias("points"),
            F.max_by("rate", "step_time").alias("last_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def request_latency_bands(samples: DataFrame) -> DataFrame:
    """Average the broker-reported p99 latencies per broker and per cluster, with status bands."""
    label_filter = (label("quantile") == "0.99") & label("request").isin(*REQUEST_KINDS)
    scopes = F.array(
        F.struct(F.lit("cluster").alias("scope"), F.lit("").alias("instance")),
        F.struct(F.lit("broker").alias("scope"), *label_columns("instance")),
    )
    amber = F.coalesce(
        *(F.when(F.col("request") == k, ms) for k, ms in AMBER_LATENCY_MS.items())
    )
    band = threshold_band(
        F.col("latency_ms"), "green", ((amber, "amber"), (RED_LATENCY_MS, "red"))
    )
    return (
        sample_gauges(samples.filter(metric_is("request_time_ms") & label_filter))
        .select("*", F.inline(scopes))
        .groupBy(*label_columns("job", "request"), "scope", "instance", "step_time")
        .agg(average_series("request_time_ms").alias("latency_ms"))
        .withColumn("band", band)
    )


def broker_utilization(samples: DataFrame) -> DataFrame:
    """Return 'network' and 'handler' thread pool utilization and bands per broker and minute."""
    network_df = sample_gauges(
        samples.filter(metric_is("network_idle_ratio"))
    ).withColumns({"pool": F.lit("network"), "value": utilization(F.col("value"), 1)})
    handler_df = counter_rate(
        samples.filter(metric_is("handler_idle_ns_total"))
    ).withColumns(
        {
            "pool": F.lit("handler"),
            "value": utilization(F.col("value"), NANOSECONDS_PER_SECOND),
        }
    )
    return (
        handler_df.unionByName(network_df.drop("sample_time"))
        .groupBy(*label_columns("job", "instance"), "pool", "step_time")
        .agg(F.avg("value").alias("busy_percent"))
        .withColumn(
            "band", threshold_band(F.col("busy_percent"), "green", BUSY_PERCENT_BANDS)
        )
    )


def broker_failure_rates(samples: DataFrame) -> DataFrame:
    """Return the instantaneous rate of each failure counter per broker and minute."""
    return (
        counter_instant_rate(samples.filter(metric_is(*FAILURE_COUNTERS)))
        .groupBy("metric", *label_columns("job", "instance"), "step_time")
        .agg(F.sum("value").alias("per_second"))
    )


def topic_failure_rates(samples: DataFrame) -> DataFrame:
    """Return instantaneous produce and fetch failure rates per cluster, topic and minute."""
    failures = samples.filter(
        metric_is(*FAILED_REQUEST_COUNTERS) & (label("topic") != "")
    )
    aggs = {
        name.removesuffix("_total"): sum_series(name)
        for name in FAILED_REQUEST_COUNTERS
    }
    return merge_series(counter_instant_rate(failures), ["job", "topic"], aggs)


def purgatory_backlog(samples: DataFrame) -> DataFrame:
    """Return the number of pending requests per broker, operation and minute."""
    gauges = sample_gauges(samples.filter(metric_is("purgatory_size")))
    return merge_series(
        gauges, ["job", "instance", "operation"], {"waiting": F.sum("value")}
    )


def jvm_resource_usage(samples: DataFrame) -> DataFrame:
    """Return thread count, memory, GC time fraction and CPU cores used per broker and minute."""
    gauges = sample_gauges(
        samples.filter(metric_is("jvm_threads", "jvm_memory_used_bytes"))
    )
    usage_df = (
        gauges.drop("sample_time")
        .unionByName(counter_rate(samples.filter(metric_is("gc_seconds_total"))))
        .unionByName(
            counter_rate(
                samples.filter(metric_is("cpu_seconds_total")), window_minutes=5
            )
        )
    )
    aggs = {
        "threads": sum_series("jvm_threads"),
        "memory_bytes": sum_series("jvm_memory_used_bytes"),
        "gc_share": sum_series("gc_seconds_total"),
        "cpu_cores": sum_series("cpu_seconds_total"),
    }
    return merge_series(usage_df, ["job", "instance"], aggs)


def broker_disk_ranking(samples: DataFrame) -> DataFrame:
    """Rank brokers by log size and by partition count, ascending, per cluster and minute."""
    totals_df = (
        sample_gauges(
            samples.filter(metric_is("log_size_bytes", "broker_partition_count"))
        )
        .groupBy(
            "metric", *label_columns("job"), "step_time", *label_columns("instance")
        )
        .agg(F.sum("value").alias("total"))
    )
    return sort_series(totals_df, ["metric", "job"], ["total", "instance"])


def store_and_driver_panels(samples: DataFrame) -> DataFrame:
    """Return store and scoring application metrics per minute, merged across restarts."""
    metric = F.col("metric")
    # The prefix filters let the scan skip other metrics before any regex is evaluated.
    is_app_metric = metric.startswith("driver_") & metric.rlike(
        APPLICATION_METRIC_PATTERN
    )
    filtered_df = samples.filter(
        (metric.startswith("store_") | is_app_metric) & is_finite("value")
    )
    panels = filtered_df.select(
        F.regexp_replace(metric, APPLICATION_METRIC_PATTERN, "driver_$2").alias(
            "panel"
        ),
        *label_columns("job", "instance"),
        "ts",
        "value",
        F.when(
            is_app_metric, F.regexp_extract(metric, APPLICATION_METRIC_PATTERN, 1)
        ).alias("app_id"),
    )
    by = ["panel", "job", "instance"]
    latest_df = latest_at_steps(panels, by, ["value", "app_id"])
    return latest_df.select(*by, "step_time", "app_id", "value")
