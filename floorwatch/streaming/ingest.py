"""Streaming jobs that validate, deduplicate and upsert incoming rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.clock import utc_date
from floorwatch.operators.messages import (
    accepted,
    filter_rejected,
    get_valid_readings,
    validate_readings,
)
from floorwatch.operators.writes import has_key, deduplicate_by_key
from floorwatch.schemas import (
    ACCEPTED_MESSAGES_SCHEMA,
    FEATURE_FIELDS,
    FEATURES,
    REJECTED_MESSAGES_SCHEMA,
    WRITES_SCHEMA,
)
from floorwatch.sources.tables import DailyTable
from floorwatch.streaming.job import StreamJob, computed_once


class IngestQuality(StreamJob):
    """Routes each message to `accepted` or `quarantine` and maintains daily counts by outcome."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.accepted = self.batch_log("accepted", ACCEPTED_MESSAGES_SCHEMA)
        self.quarantine = self.batch_log("quarantine", REJECTED_MESSAGES_SCHEMA)
        self.counts = self.batch_log(
            "counts",
            "sent_date date, outcome string, messages bigint, first_offset bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            self.accepted.write(accepted(batch_df), batch_id)
            self.quarantine.write(filter_rejected(batch_df), batch_id)
            increments = batch_df.select(
                utc_date("sent_at").alias("sent_date"),
                F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
                F.lit(1).alias("messages"),
                F.col("msg_offset").alias("first_offset"),
            )
            running_totals = (
                increments.unionByName(self.counts.read([batch_id - 1]))
                .groupBy("sent_date", "outcome")
                .agg(
                    F.sum("messages").alias("messages"),
                    F.min("first_offset").alias("first_offset"),
                )
            )
            self.counts.write(running_totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.newest()


class DeduplicateReadings(StreamJob):
    """Emits each reading once, regardless of how late it or its duplicates arrive.

    State is never evicted, so run this with the RocksDB state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.readings = self.batch_log(
            "readings",
            f"station_id string, sent_at timestamp, {FEATURE_FIELDS}, msg_offset bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        readings = get_valid_readings(stream).withColumn(
            "batch_time", F.current_timestamp()
        )
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        return readings.groupBy("station_id", "sent_at", *FEATURES).agg(
            F.min("msg_offset").alias("msg_offset"),
            (F.min("batch_time") == F.max("batch_time")).alias("first_seen"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.write(batch_df.filter("first_seen"), batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()


class UpsertReadings(StreamJob):
    """Upserts a stream of writes into a keyed table; writes without a key go to `quarantine`.

    The table stores each row's `write_id`, so stale, duplicate or replayed writes have no effect.
    Each micro-batch writes only its latest row per key, regardless of the target partitions' size.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table: str | None = None,
        name: str | None = None,
    ):
        super().__init__(spark, output)
        self.table = DailyTable(spark, table or f"{output}/readings").create(name)
        self.quarantine = self.batch_log("quarantine", WRITES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            self.quarantine.write(batch_df.filter(~has_key()), batch_id)
            self.table.upsert(
                deduplicate_by_key(batch_df.filter(has_key()), "write_id")
            )

    def result(self) -> DataFrame:
        return self.table.rows().drop("msg_offset")
