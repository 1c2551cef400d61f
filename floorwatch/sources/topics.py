"""Reading and writing the message topic, backed by Kafka or files."""

import math
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from floorwatch.schemas import MESSAGES_SCHEMA
from floorwatch.sources.dataset import batch_limit_options
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import create_scratch_folder

MAX_TOPIC_PARTITIONS = 2**16
BATCH_ROWS = 50_000_000


def bounded_reader(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a stream reader, applying a default micro-batch size limit if `options` has none."""
    default_limit = (
        {"maxOffsetsPerTrigger": BATCH_ROWS}
        if source_format == "kafka"
        else batch_limit_options(spark)
    )
    reader = spark.readStream.format(source_format).options(**options)
    has_limit = any(re.fullmatch("(?i)max.+PerTrigger", name) for name in options)
    return reader if has_limit else reader.options(**default_limit)


def read_message_stream(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream `msg_offset`, `sent_at` and `value` from Kafka, or from files with those columns."""
    reader = bounded_reader(spark, source_format, options)
    if source_format == "kafka":
        return kafka_messages(reader.load())
    return reader.schema(MESSAGES_SCHEMA).load()


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Offsets are unique only within a partition, so `msg_offset` encodes both offset and partition.
    """
    offset = F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")
    return records.select(
        offset.alias("msg_offset"), F.col("timestamp").alias("sent_at"), "value"
    )


def write_messages(
    messages: DataFrame, sink_format: str, options: Mapping[str, str]
) -> None:
    """Append each `value` to a sink such as 'kafka' or 'text'."""
    messages.write.format(sink_format).options(**options).mode("append").save()


def replay_in_order(
    messages: DataFrame, batch_rows: int = BATCH_ROWS, at_least: int = 1
) -> Iterator[DataFrame]:
    """Replay stored messages as a stream in offset order, for use with `StreamJob.replay`.

    The offset range is split into equal intervals of about `batch_rows` messages, or into
    `at_least` intervals if that is more. Micro-batches are deterministic for a given input.
    """
    spark = messages.sparkSession
    offset = F.col("msg_offset")
    count, min_offset, max_offset = messages.agg(
        F.count("*"), F.min(offset), F.max(offset)
    ).first()
    if not count:
        return
    interval_width = (max_offset - min_offset) // max(
        at_least, math.ceil(count / batch_rows)
    ) + 1
    interval = F.expr(
        f"(CAST(msg_offset AS DECIMAL(20)) - {min_offset}) DIV {interval_width}"
    )
    topic_folder = Folder(spark, create_scratch_folder(spark, "replay"))
    stream = spark.readStream.schema(messages.schema).parquet(
        f"{topic_folder.location}/interval=*"
    )
    for _ in topic_folder.publish_in_turn(
        messages.withColumn("interval", interval), "interval"
    ):
        yield stream
