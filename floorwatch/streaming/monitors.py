"""Streaming jobs that monitor data drift and cluster traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.clock import MINUTE, ceil_time, utc_date
from floorwatch.functions.labels import label
from floorwatch.operators.distances import SIDES
from floorwatch.operators.histograms import (
    BIN_EDGES_SCHEMA,
    compute_bin_edges,
    compute_histogram_distances,
    with_bin,
)
from floorwatch.operators.messages import get_valid_readings
from floorwatch.operators.readings import unpivot_features
from floorwatch.operators.series import counter_rate, metric_is, downsample_metrics
from floorwatch.schemas import METRIC_SAMPLES_SCHEMA
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import materialize
from floorwatch.streaming.job import StreamJob

TRAFFIC_COUNTERS = ("messages_in_total", "bytes_in_total", "bytes_out_total")


class DriftMonitor(StreamJob):
    """Tracks the daily Kolmogorov-Smirnov statistic against a baseline, to within `ks_error`.

    State holds one histogram per day and feature instead of raw readings, and each micro-batch
    upserts only the affected days. The baseline histogram is saved on the first run so that a
    restarted job uses the same bins.
    """

    KEY = ("sent_date", "feature")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        baseline: DataFrame,
        ks_error: float = 0.005,
    ):
        super().__init__(spark, output)
        values_df = unpivot_features(baseline)
        edges_dir, counts_dir = (
            Folder(spark, f"{output}/baseline/{part}") for part in ("edges", "counts")
        )
        if not edges_dir.exists():
            edges_dir.publish(
                compute_bin_edges(values_df, ks_error).write.format("parquet")
            )
        self.edges = edges_dir.read(BIN_EDGES_SCHEMA)
        if not counts_dir.exists():
            by_bin = with_bin(values_df, self.edges).groupBy("feature", "bin")
            counts_dir.publish(
                by_bin.agg(F.count("*").alias("baseline")).write.format("parquet")
            )
        self.baseline = counts_dir.read("feature string, bin int, baseline bigint")
        self.histograms = self.state_log(
            "histograms",
            "sent_date date, feature string, bins array<struct<bin: int, current: bigint>>",
            *self.KEY,
        )
        self.reports = self.state_log(
            "reports",
            "sent_date date, feature string, baseline_count bigint, current_count bigint, "
            "ks_statistic double",
            *self.KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        binned_df = with_bin(
            unpivot_features(get_valid_readings(stream), keep=["sent_at"]), self.edges
        )
        return binned_df.select(
            utc_date("sent_at").alias("sent_date"), "feature", "bin"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updated_df = self._add_to_histograms(batch, batch_id)
        # Replicate the baseline histogram (a few hundred bins) for each updated day.
        baseline_df = updated_df.select(*self.KEY).join(self.baseline, "feature")
        bins_df = (
            updated_df.select(*self.KEY, F.inline("bins"))
            .unionByName(baseline_df, allowMissingColumns=True)
            .groupBy(*self.KEY, F.col("bin").alias("value"))
            .agg(*(F.zeroifnull(F.sum(side)).alias(side) for side in SIDES))
        )
        self.reports.write(
            compute_histogram_distances(bins_df, list(self.KEY)), batch_id
        )

    def result(self) -> DataFrame:
        return self.reports.read()

    def _add_to_histograms(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch's bin counts into the daily histograms and return the updated ones."""
        counts_df = batch.groupBy(*self.KEY, "bin").agg(F.count("*").alias("current"))
        incoming_df = materialize(counts_df, "bins")
        previous_df = self.histograms.read(batch_id - 1, keys=incoming_df)
        merged_df = (
            incoming_df.unionByName(previous_df.select(*self.KEY, F.inline("bins")))
            .groupBy(*self.KEY, "bin")
            .agg(F.sum("current").alias("current"))
            .groupBy(*self.KEY)
            .agg(F.collect_list(F.struct("bin", "current")).alias("bins"))
        )
        self.histograms.write(merged_df, batch_id)
        return self.histograms.changes.read([batch_id])


class CounterRates(StreamJob):
    """Tracks message and byte rates by cluster and minute, handling late and duplicate samples.

    A late sample can reveal a counter reset anywhere in its minute, so samples are retained,
    sorted by minute, with an index from minute to batch IDs. Each micro-batch reads only the
    batches indexed for its minutes and recomputes only the affected clusters and minutes.
    """

    KEY = ("metric", "job", "step_time")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        samples_schema = f"{METRIC_SAMPLES_SCHEMA}, job string, step_time timestamp"
        self.samples = self.batch_log("samples", samples_schema)
        index_schema = "step_time timestamp, batches array<long>"
        self.index = self.state_log("index", index_schema, "step_time")
        self.rates = self.state_log(
            "rates",
            "metric string, job string, step_time timestamp, "
            "series_count bigint, per_second double",
            *self.KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(metric_is(*TRAFFIC_COUNTERS) & (label("topic") == ""))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key_columns = {"job": label("job"), "step_time": ceil_time("ts", MINUTE)}
        downsampled_df = downsample_metrics(batch).withColumns(key_columns)
        self.samples.write(downsampled_df.sortWithinPartitions("step_time"), batch_id)
        incoming_df = self.samples.read([batch_id])
        affected_df = self._samples_of_minutes(incoming_df, batch_id).join(
            incoming_df.select(*self.KEY).distinct(), list(self.KEY), "left_semi"
        )
        rates_df = (
            counter_rate(affected_df)
            .withColumn("job", label("job"))
            .groupBy(*self.KEY)
            .agg(F.count("*").alias("series_count"), F.sum("value").alias("per_second"))
        )
        self.rates.write(rates_df, batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()

    def _samples_of_minutes(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Index the batch, then read its time range from all batches sharing a minute with it."""
        previous_df = self.index.read(batch_id - 1, keys=incoming_df)
        minute_batches_df = previous_df.selectExpr(
            "step_time", "explode(batches) AS batch"
        ).union(incoming_df.select("step_time", F.lit(batch_id)))
        index_df = minute_batches_df.groupBy("step_time").agg(
            F.collect_set("batch").alias("batches")
        )
        self.index.write(index_df, batch_id)
        batch_ids, min_micros, max_micros = (
            self.index.changes.read([batch_id])
            .selectExpr("explode(batches) AS batch", "unix_micros(step_time) AS micros")
            .agg(F.collect_set("batch"), F.min("micros"), F.max("micros"))
            .first()
        )
        time_range = (
            F.timestamp_micros(F.lit(micros or 0))
            for micros in (min_micros, max_micros)
        )
        return self.samples.read(batch_ids).filter(
            F.col("step_time").between(*time_range)
        )
