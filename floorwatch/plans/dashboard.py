"""Evaluate all monitoring dashboard panels in a single run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from floorwatch.operators import panels
from floorwatch.operators.series import downsample_metrics
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import materialize

DASHBOARD_SCHEMA = (
    "panel string, job string, legend string, measure string, step_time timestamp, "
    "value double, band string"
)


@dataclass(frozen=True)
class Panel:
    """A panel definition: its query, legend columns and threshold band column per measure.

    Every numeric column in the query result is treated as a measure.
    """

    table: Callable[[DataFrame], DataFrame]
    legend: Sequence[str] = ()
    bands: Mapping[str, str] = field(default_factory=dict)
    time: str = "step_time"

    def points(self, samples: DataFrame) -> DataFrame:
        """Evaluate the panel and unpivot it to long format, one row per non-null measure."""
        panel_df = self.table(samples)
        measures = (
            F.struct(
                F.lit(column.name).alias("measure"),
                F.col(column.name).cast("double").alias("value"),
                F.expr(self.bands.get(column.name, "string(NULL)")).alias("band"),
            )
            for column in panel_df.schema
            if isinstance(column.dataType, NumericType)
        )
        legend_labels = (F.concat(F.lit(f"{name}="), name) for name in self.legend)
        return panel_df.select(
            F.lit(self.table.__name__).alias("panel"),
            "job",
            F.concat_ws(",", *legend_labels).alias("legend"),
            F.col(self.time).alias("step_time"),
            F.inline(F.array(*measures)),
        ).filter("value IS NOT NULL")


PANELS = (
    Panel(
        panels.cluster_health,
        bands={"brokers_online": "broker_band", "under_replicated": "replication_band"},
    ),
    Panel(panels.controller_roles, ["instance"], {"active": "role"}),
    Panel(panels.broker_leadership, ["instance"]),
    Panel(panels.partition_replicas, ["instance", "topic", "partition"]),
    Panel(panels.cluster_message_totals, time="last_step"),
    Panel(panels.broker_utilization, ["instance", "pool"], {"busy_percent": "band"}),
    Panel(
        panels.request_latency_bands,
        ["request", "scope", "instance"],
        {"latency_ms": "band"},
    ),
    Panel(panels.topic_throughput, ["topic"]),
    Panel(panels.broker_traffic_curves, ["instance", "panel"]),
    Panel(panels.broker_failure_rates, ["instance", "metric"]),
    Panel(panels.topic_failure_rates, ["topic"]),
    Panel(panels.purgatory_backlog, ["instance", "operation"]),
    Panel(panels.broker_disk_ranking, ["instance", "metric"]),
    Panel(panels.jvm_resource_usage, ["instance"]),
    Panel(panels.store_and_driver_panels, ["instance", "panel"]),
)


def dashboard_refresh(samples: DataFrame, location: str) -> None:
    """Write all panels as one new version of the dashboard, partitioned by panel.

    The raw samples are scanned once and materialized as a downsampled copy sorted by metric, so
    each panel reads only the metrics it needs.
    """
    downsampled = materialize(
        downsample_metrics(samples).sortWithinPartitions("metric"), "samples"
    )
    points = reduce(
        DataFrame.unionByName, (panel.points(downsampled) for panel in PANELS)
    )
    writer = points.write.format("parquet").partitionBy("panel")
    Folder(samples.sparkSession, location).publish_version(writer)


def read_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Read the data points from the latest completed dashboard refresh."""
    return Folder(spark, location).newest_version().read(DASHBOARD_SCHEMA)
