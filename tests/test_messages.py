"""Tests for message parsing, validation and publishing, and for API request validation."""

import json
from collections import Counter

from floorwatch.operators.messages import MESSAGE_FIELDS, with_record_time
from floorwatch.plans.maintenance import validate_and_quarantine_messages
from floorwatch.queries import messages, outliers, scoring
from floorwatch.schemas import FEATURES, REJECTED_MESSAGES_SCHEMA
from floorwatch.sources.dataset import read_table
from floorwatch.sources.folders import Folder
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.topics import kafka_messages
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    select_columns,
    make_reading,
    create_readings_df,
    rows_of,
)


def test_parsing_keeps_all_messages_and_nulls_mistyped_fields(spark, data_dir):
    expected = naive.validate_messages(load(data_dir, "sensor_messages"))
    parsed_df = messages.parse_messages(spark, data_dir)
    assert_same_rows(
        parsed_df, select_columns(expected, "msg_offset", *MESSAGE_FIELDS), tolerance=0
    )


def test_validation_returns_first_matching_reject_reason(spark, data_dir):
    expected = [
        {"msg_offset": message["msg_offset"], "reject_reason": message["fault"]}
        for message in naive.validate_messages(load(data_dir, "sensor_messages"))
    ]
    assert_same_rows(messages.validate_messages(spark, data_dir), expected)


def test_rejected_messages_are_quarantined_with_raw_bytes(spark, awkward_dir, tmp_path):
    validate_and_quarantine_messages(
        read_table(spark, awkward_dir, "sensor_messages"), str(tmp_path)
    )

    validated = naive.validate_messages(load(awkward_dir, "sensor_messages"))
    rejected = [
        dict(row, reject_reason=row["fault"]) for row in validated if row["fault"]
    ]
    quarantined_df = (
        Folder(spark, tmp_path).newest_version().read(REJECTED_MESSAGES_SCHEMA)
    )
    assert_same_rows(quarantined_df, select_columns(rejected, *quarantined_df.columns))


def test_published_readings_decode_to_stored_values(spark, data_dir):
    published = rows_of(messages.publish_readings(spark, data_dir))

    expected = select_columns(
        naive.filter_finite_rows(load(data_dir, "scored_readings")), *MESSAGE_FIELDS
    )
    assert_same_rows(select_columns(published, *MESSAGE_FIELDS), expected, tolerance=0)
    assert_same_rows(
        [json.loads(row["value"]) for row in published], expected, tolerance=0
    )


def test_kafka_offsets_stay_unique_and_ordered_across_partitions(spark):
    records = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": at(offset),
            "value": b"",
        }
        for offset in range(3)
        for partition in range(2)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = kafka_messages(create_local_dataframe(spark, records, schema))
    offsets = [message["msg_offset"] for message in messages_df.collect()]
    assert offsets == sorted(set(offsets))


def test_with_record_time_uses_provided_timestamp(spark):
    timestamp = at(5).replace(tzinfo=None)
    result_df = with_record_time(
        create_readings_df(spark, [make_reading("a", None)]), timestamp
    )
    assert rows_of(result_df) == [make_reading("a", at(5))]


def load_and_validate_requests(data_dir):
    deduplicated = {
        row["request_id"]: row for row in load(data_dir, "api_requests")
    }.values()
    return [
        row | naive.validate_json_document(row["body"], FEATURES)
        for row in deduplicated
    ]


def test_predictions_use_model_active_at_request_time(spark, data_dir):
    requests = [
        row for row in load_and_validate_requests(data_dir) if row["route"] == "predict"
    ]
    models = naive.SavedModels(data_dir)
    valid_requests = [row for row in requests if not row["fault"]]
    scored = models.judge(
        valid_requests, lambda row: models.in_service(row["received_at"])
    )

    result_df = scoring.predict_requests(spark, data_dir)

    expected = [
        dict(
            row, error=None, is_anomaly=row["is_outlier"], model_version=row["model_id"]
        )
        for row in scored
    ]
    expected += [
        dict.fromkeys(result_df.columns)
        | {"request_id": row["request_id"], "error": row["fault"]}
        for row in requests
        if row["fault"]
    ]
    assert_same_rows(
        result_df, select_columns(expected, *result_df.columns), tolerance=0
    )


def test_request_outcomes_count_each_request_once(spark, data_dir):
    def is_digits(text, max_length):
        return text.isascii() and text.isdigit() and len(text) <= max_length

    def get_outcome(request):
        route, arg = request["route"], request["argument"]
        if route == "outliers_count" and not (
            arg and arg[-1] in "mhd" and is_digits(arg[:-1], 5)
        ):
            return "invalid_range"
        if route == "latest_anomalies" and not (arg is None or is_digits(arg, 4)):
            return "invalid_limit"
        return route == "predict" and request["fault"] or "ok"

    expected_counts = Counter(
        (naive.day_of(row, "received_at"), row["route"], get_outcome(row))
        for row in load_and_validate_requests(data_dir)
    )
    result = outliers.request_outcomes(spark, data_dir).collect()
    assert {tuple(row[:3]): row["requests"] for row in result} == expected_counts
