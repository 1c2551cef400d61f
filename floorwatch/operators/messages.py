"""Parsing, validation and serialization of station messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import timestamp_literal, parse_time_range
from floorwatch.functions.documents import first_validation_error, parse_json_object
from floorwatch.functions.values import is_finite, has_finite_features
from floorwatch.operators.ordering import with_running_max
from floorwatch.operators.summaries import aggregate_to_rows
from floorwatch.schemas import FEATURES

MESSAGE_FIELDS = {"station_id": "string", **dict.fromkeys(FEATURES, "double")}


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse `value` into `station_id` and feature columns; missing or mistyped fields are null."""
    return validate_readings(messages).drop("reject_reason")


def validate_readings(messages: DataFrame) -> DataFrame:
    """Parse the messages and add `reject_reason`, which is null for those that can be scored.

    Stations send JSON with single or double quotes. Supports batch and streaming DataFrames.
    """
    payload = F.make_valid_utf8(F.col("value").cast("string"))
    document = F.col("_document")
    parsed_df = messages.withColumn(
        "_document", parse_json_object(payload, MESSAGE_FIELDS, single_quotes=True)
    )
    checks = {"station_id": F.col("station_id") != ""}
    checks |= {feature: is_finite(feature) for feature in FEATURES}
    return (
        parsed_df.withColumns({name: document[name] for name in MESSAGE_FIELDS})
        .withColumn("reject_reason", first_validation_error(document, checks))
        .drop("_document")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the readings that passed `validate_readings`."""
    return validated_df.filter("reject_reason IS NULL").drop("value", "reject_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return messages that failed `validate_readings`, with their raw value and reject reason."""
    return validated_df.filter("reject_reason IS NOT NULL").drop(*MESSAGE_FIELDS)


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Parse the messages and return only the valid readings."""
    return accepted(validate_readings(messages))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading's station ID and features to a single-line JSON `value`.

    Readings with null or non-finite features are dropped.
    """
    return readings.filter(has_finite_features()).select(
        F.to_json(F.struct(*MESSAGE_FIELDS)).alias("value")
    )


def with_record_time(readings: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set `record_time` to `now`, defaulting to the processing time (constant per micro-batch)."""
    return readings.withColumn(
        "record_time", timestamp_literal(now) if now else F.current_timestamp()
    )


def message_lateness(messages: DataFrame, watermark_delays: Sequence[str]) -> DataFrame:
    """Return the count and fraction of late messages for each watermark delay, such as '5m'.

    A message is late if its `sent_at` trails the maximum at earlier offsets by more than the delay.
    This is an upper bound on the messages that a watermark with that delay could drop.
    """
    running_max_df = with_running_max(
        messages.select("msg_offset", "sent_at"), "sent_at", ["msg_offset"]
    )
    lateness_micros = F.unix_micros("sent_at_max") - F.unix_micros("sent_at")
    summaries = []
    for delay in watermark_delays:
        late_count = F.count_if(lateness_micros > parse_time_range(delay))
        late_fraction = F.try_divide(late_count, F.count("*"))
        summaries.append(
            {
                "horizon": F.lit(delay),
                "late_messages": late_count,
                "late_share": late_fraction,
            }
        )
    return aggregate_to_rows(running_max_df, summaries)
