"""Streaming jobs that track the latest anomalies, status and residuals of stations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorwatch.operators.messages import get_valid_readings
from floorwatch.operators.outliers import latest_anomalies
from floorwatch.operators.readings import validate_limit, filter_outliers
from floorwatch.operators.trailing import HISTORY_SIZE, weighted_trailing_mean
from floorwatch.schemas import (
    FEATURE_FIELDS,
    FEATURES,
    READING_COLUMNS,
    READINGS_SCHEMA,
)
from floorwatch.sources.scratch import materialize
from floorwatch.streaming.job import StreamJob, computed_once


class LatestAnomaliesBoard(StreamJob):
    """Publishes the latest outliers after each micro-batch; scored rows may arrive out of order."""

    def __init__(self, spark: SparkSession, output: str, limit: int = 10):
        super().__init__(spark, output)
        self.limit = validate_limit(limit)
        self.boards = self.batch_log("boards", f"position int, {READINGS_SCHEMA}")

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_outliers(stream).select(*READING_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates_df = batch.unionByName(
            self.boards.read([batch_id - 1]).drop("position")
        )
        self.boards.write(latest_anomalies(candidates_df, self.limit), batch_id)

    def result(self) -> DataFrame:
        return self.boards.newest()


class StationStatus(StreamJob):
    """Tracks each station's message count, latest message, and per-feature mean and stddev."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.status = self.state_log(
            "status",
            "station_id string, feature string, readings bigint, last_seen timestamp, "
            "latest_value double, mean double, deviation double",
            "station_id",
            "feature",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("sent_at", "msg_offset", *FEATURES))

        def summarize_feature(feature: str) -> Column:
            has_variance = F.min(feature) < F.max(feature)
            return F.struct(
                F.lit(feature).alias("feature"),
                latest_reading[feature].alias("latest_value"),
                F.avg(feature).alias("mean"),
                F.when(has_variance, F.stddev_pop(feature))
                .otherwise(0.0)
                .alias("deviation"),
            )

        return (
            get_valid_readings(stream)
            .groupBy("station_id")
            .agg(
                F.count("*").alias("readings"),
                latest_reading["sent_at"].alias("last_seen"),
                F.array(*map(summarize_feature, FEATURES)).alias("profiles"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.status.write(batch.select("*", F.inline("profiles")), batch_id)

    def result(self) -> DataFrame:
        return self.status.read()


class TrailingResiduals(StreamJob):
    """Computes residuals from each station's weighted trailing mean, for input in offset order.

    A per-key stateful function would send all of a hot station's rows to one task. To avoid that
    skew, the last `keep` readings per station are stored in a state table, and the batch operator,
    which splits hot keys, runs on that history plus the new messages. Each micro-batch recomputes
    and upserts history only for the stations it contains.
    """

    def __init__(self, spark: SparkSession, output: str, keep: int = HISTORY_SIZE):
        super().__init__(spark, output)
        self.keep = keep
        key_fields = "msg_offset bigint, station_id string"
        residual_fields = ", ".join(
            f"{feature}_residual double" for feature in FEATURES
        )
        self.residuals = self.batch_log("residuals", f"{key_fields}, {residual_fields}")
        history_schema = f"station_id string, recent array<struct<msg_offset bigint, {FEATURE_FIELDS}>>"
        self.histories = self.state_log("histories", history_schema, "station_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_readings(stream).select("msg_offset", "station_id", *FEATURES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            history_df = self.histories.read(batch_id - 1, keys=batch)
            previous_df = history_df.selectExpr(
                "station_id", "inline(recent)", "false AS is_new"
            )
            readings_df = batch.withColumn("is_new", F.lit(True)).unionByName(
                previous_df
            )
            readings_df = materialize(readings_df, "histories")
        residuals_df = weighted_trailing_mean(readings_df, "msg_offset", keep=self.keep)
        self.residuals.write(residuals_df.filter("is_new"), batch_id)

        recency_window = Window.partitionBy("station_id").orderBy(F.desc("msg_offset"))
        history_df = (
            readings_df.withColumn("age", F.row_number().over(recency_window))
            .filter(F.col("age") <= self.keep)
            .groupBy("station_id")
            .agg(F.collect_list(F.struct("msg_offset", *FEATURES)).alias("recent"))
        )
        self.histories.write(history_df, batch_id)

    def result(self) -> DataFrame:
        return self.residuals.read()
