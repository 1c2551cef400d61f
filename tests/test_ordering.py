"""Tests for the operators that replace whole-group windows: ranges, runs, shards and quantiles."""

import random
from bisect import bisect_right
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorwatch.operators import balance, ordering, quantiles
from floorwatch.operators.ordering import (
    RANGE,
    with_bucket_index,
    with_row_number,
    with_range_id,
)
from floorwatch.operators.runs import find_runs
from floorwatch.operators.stations import sensor_faults
from floorwatch.operators.trailing import weighted_trailing_mean
from floorwatch.sources.local import create_local_dataframe
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    make_reading,
    create_readings_df,
    rows_of,
    with_read_counter,
)


@pytest.mark.parametrize("bounds", [[], [5], [2, 2, 7], [0, 1, 3, 4, 6, 7, 8, 11]])
def test_bucket_index_matches_bisect_right(spark, bounds):
    bucketed_df = with_bucket_index(
        spark.range(-1, 13), ["id"], [{"id": b} for b in bounds], "below"
    )
    assert dict(bucketed_df.collect()) == {
        n: bisect_right(bounds, n) for n in range(-1, 13)
    }


def test_range_partitioning_splits_skewed_timestamp(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "timestamp_micros(if(id % 3 = 0, 12345, id)) AS time", "string(id) AS station"
    )
    range_sizes_df = (
        with_range_id(skewed_df, ["time", "station"]).groupBy(RANGE).count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize(
    ("count", "scans"), [(0, 0), (3_000, 2), (70_500, 1), (200_000, 1)]
)
def test_stored_sample_limits_scans_without_changing_ranges(
    spark, monkeypatch, count, scans
):
    monkeypatch.setattr(ordering, "MAX_RANGES", 50)
    df, rows_read = with_read_counter(spark.range(count))

    ranged_df = with_range_id(df, ["id"], store_sample=True)

    assert rows_read.value == scans * count
    expected_df = with_range_id(df, ["id"]).groupBy(RANGE).count()
    assert_same_rows(ranged_df.groupBy(RANGE).count(), rows_of(expected_df))


def test_row_numbers_restart_per_group_and_continue_across_ranges(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 2 = 0, 0, id % 7) AS kind")
    expected = [
        {"position": position, "id": row_id, "kind": kind}
        for kind, row_ids in naive.group_by(
            range(5000), lambda n: n % 2 and n % 7
        ).items()
        for position, row_id in enumerate(row_ids, start=1)
    ]
    assert_same_rows(with_row_number(df, ["id"], by=["kind"]), expected)


def test_runs_continue_across_minutes_and_days(spark):
    rng = random.Random(1)
    rows = []
    seconds = 0
    state = 0
    for _ in range(600):
        seconds += rng.choice([1, 1, 1, 5, 20, 200, 900, 8000])
        state = rng.randrange(2) if rng.random() < 0.5 else state
        rows.append({"key": "k", "time": at(seconds), "value": state})
    runs = [list(run) for _, run in groupby(rows, lambda row: row["value"])]
    expected = [
        {
            "key": "k",
            "state": run[0]["value"],
            "started_at": run[0]["time"],
            "ended_at": run[-1]["time"],
            "length": len(run),
            "next_at": next_run and next_run[0]["time"],
        }
        for run, next_run in zip(runs, [*runs[1:], None])
    ]

    df = create_local_dataframe(spark, rows, "key string, time timestamp, value int")
    assert_same_rows(find_runs(df, ["key"], "time", F.col("value")), expected)


def test_find_runs_parallelism_scales_with_group_size(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1000, raising=False)
    for row_count in (5_000, 20_000):
        df = spark.range(row_count).selectExpr(
            "id < 0 AS key", "timestamp_seconds(id) AS time", "id"
        )
        runs_df = find_runs(df, ["key"], "time", F.col("id"))
        partition_sizes = [
            row["count"]
            for row in runs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == row_count
        assert max(partition_sizes) < 1500


def test_sensor_faults_handle_duplicate_and_null_timestamps_and_signed_zeros(spark):
    timestamps = [None, None, at(-1), at(-1), at(0), at(70), at(70)]
    rows = [
        make_reading(station, ts, 0.0 if ts == at(0) else -0.0)
        for station in ("a", None)
        for ts in timestamps
    ]
    rows += [
        make_reading("a", at(80)),
        *[make_reading("b", None, None)] * 3,
        make_reading("b", at()),
    ]
    faults = rows_of(sensor_faults(create_readings_df(spark, rows), 3, ["humidity"]))

    stuck_fault = {"feature": "humidity", "fault": "stuck", "value": 0.0, "readings": 7}
    stuck_fault |= {"started_at": at(-1), "ended_at": at(70), "recovered_at": None}
    dead_fault = dict.fromkeys(stuck_fault) | {
        "feature": "humidity",
        "fault": "dead",
        "readings": 3,
    }
    expected = [
        dict(stuck_fault, station_id="a", recovered_at=at(80)),
        dict(stuck_fault, station_id=None),
        dict(dead_fault, station_id="b"),
    ]
    assert_same_rows(faults, expected)
    assert {repr(fault["value"]) for fault in faults} == {"0.0", "None"}


@pytest.mark.parametrize("keep", [1, 3, 300])
def test_trailing_mean_spans_chunks_and_recovers_from_extreme_value(spark, keep):
    rng = random.Random(2)
    series = [1e15 if i == 20 else rng.gauss(60, 3) for i in range(30 * keep + 40)]
    readings_df = create_readings_df(
        spark, [make_reading("busy", at(i), x) for i, x in enumerate(series)]
    )

    result_df = weighted_trailing_mean(
        readings_df, priors={"humidity": 60.0}, keep=keep
    )

    expected = [
        {
            "record_time": at(i),
            "humidity_mean": naive.trailing_mean(series[:i], 60.0, keep),
        }
        for i in range(len(series))
    ]
    assert_same_rows(result_df.select("record_time", "humidity_mean"), expected)


@pytest.mark.parametrize("broadcast_limit", [balance.MAX_BROADCAST_ROWS, 0])
def test_shards_split_only_hot_keys_and_join_every_row_once(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(balance, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", broadcast_limit)
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, 1 + id % 50) AS key"
    )
    lookup_df = spark.range(51).selectExpr("id AS key", "-id AS fact")

    joined_rows = balance.Shards(skewed_df, "key").join(skewed_df, lookup_df).collect()

    assert sorted(row["id"] for row in joined_rows) == list(range(3000))
    assert all(row["fact"] == -row["key"] for row in joined_rows)
    shards = naive.group_by(joined_rows, lambda row: (row["key"], row[balance.SHARD]))
    assert len(shards) == 10 + 50
    assert max(map(len, shards.values())) < 150


@pytest.mark.parametrize(("cells", "rows_per_cell"), [(4096, 50_000), (4, 30)])
def test_score_quantiles_are_exact(spark, monkeypatch, cells, rows_per_cell):
    monkeypatch.setattr(quantiles, "CELLS", cells)
    monkeypatch.setattr(quantiles, "ROWS_PER_CELL", rows_per_cell)
    rng = random.Random(3)
    scores_by_key = {
        "spread": [rng.uniform(0.3, 1) for _ in range(900)],
        "tied": [rng.choice([0.5, 0.5 + 1e-12, 1.0]) for _ in range(801)],
        "single": [0.25],
    }
    rows = [
        {"key": key, "anomaly_score": x}
        for key, xs in scores_by_key.items()
        for x in [*xs, None]
    ]
    scored_df = create_local_dataframe(spark, rows, "key string, anomaly_score double")
    probabilities = [0.0, 0.37, 0.99875, 1.0]

    def compute_quantiles(scores):
        return [
            {"probability": p, "quantile": float(np.quantile(scores, p))}
            for p in probabilities
        ]

    expected_by_key = [
        dict(row, key=key)
        for key, scores in scores_by_key.items()
        for row in compute_quantiles(scores)
    ]
    assert_same_rows(
        quantiles.score_quantiles(scored_df, probabilities, ["key"]),
        expected_by_key,
        1e-14,
    )
    expected_overall = compute_quantiles(sum(scores_by_key.values(), []))
    assert_same_rows(
        quantiles.score_quantiles(scored_df, probabilities), expected_overall, 1e-14
    )
