"""Queries on the message topic."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators import messages
from floorwatch.operators.balance import spread
from floorwatch.plans import maintenance
from floorwatch.queries.inputs import read_stored_readings
from floorwatch.sources.dataset import read_table
from floorwatch.sources.scratch import create_scratch_folder


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into a typed reading."""
    raw_df = spread(read_table(spark, data_dir, "sensor_messages"))
    return messages.parse_readings(raw_df).select(
        "msg_offset", *messages.MESSAGE_FIELDS
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's reject reason, if any, and quarantine the rejected messages."""
    raw_df = spread(read_table(spark, data_dir, "sensor_messages"))
    return maintenance.validate_and_quarantine_messages(
        raw_df, create_scratch_folder(spark, "rejected-messages")
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings as messages, then read and parse them as a consumer would."""
    topic_dir = create_scratch_folder(spark, "topic")
    maintenance.publish_readings(
        spread(read_stored_readings(spark, data_dir)), "text", {"path": topic_dir}
    )
    return messages.parse_readings(spark.read.text(topic_dir))


def message_lateness(
    spark: SparkSession, data_dir: str, horizons: str = "0m,1m,1h,1d,7d"
) -> DataFrame:
    """Count messages arriving later than each horizon, to help choose a streaming watermark."""
    raw_df = read_table(spark, data_dir, "sensor_messages")
    return messages.message_lateness(raw_df, horizons.split(","))


MESSAGE_LATENESS_SQL = """
SELECT horizon, count(*) FILTER (delay > minutes * 6e7) AS late_messages,
       late_messages / nullif(count(delay), 0) AS late_share
FROM (VALUES ('0m', 0), ('1m', 1), ('1h', 60), ('1d', 1440), ('7d', 10080))
    AS horizons(horizon, minutes)
LEFT JOIN (SELECT epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS delay
           FROM sensor_messages) ON true
GROUP BY horizon
"""
