"""Tests for queries on stored readings: arguments, edge cases and approximate aggregates."""

from datetime import timedelta

import pytest

from floorwatch.functions.clock import DAY, HOUR, parse_time_range
from floorwatch.operators import outliers, readings
from floorwatch.queries import readings as queries
from floorwatch.schemas import FEATURES
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    make_reading,
    create_readings_df,
    rows_of,
)


def test_parse_time_range_accepts_digits_with_unit():
    assert [parse_time_range(text) for text in ("0m", "004h", "30d")] == [
        0,
        4 * HOUR,
        30 * DAY,
    ]


@pytest.mark.parametrize(
    "text", ["", "5s", "1H", "1.5h", "h", "-5m", "1h\n", "٣m", " 1h"]
)
def test_parse_time_range_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="time range"):
        parse_time_range(text)


def test_very_large_time_range_includes_all_rows_up_to_now(spark):
    readings_df = create_readings_df(
        spark, [make_reading("a", at(days=d), outlier=True) for d in (-30_000, 0, 1)]
    )
    assert (
        outliers.outliers_count(readings_df, ["9" * 30 + "d"], at()).first()[
            "outliers_count"
        ]
        == 2
    )


@pytest.mark.parametrize("operator", [outliers.latest_anomalies, readings.preview])
def test_negative_limit_is_rejected(spark, operator):
    with pytest.raises(ValueError, match="negative"):
        operator(create_readings_df(spark, []), -1)


def test_preview_returns_ten_distinct_stored_rows(spark, sample_dir):
    rows_by_key = {
        (r["station_id"], r["record_time"]): r
        for r in load(sample_dir, "scored_readings")
    }
    preview_rows = rows_of(queries.preview_readings(spark, sample_dir))
    keys = {(row["station_id"], row["record_time"]) for row in preview_rows}
    assert len(keys) == 10
    assert_same_rows(preview_rows, [rows_by_key[key] for key in keys])


def test_baseline_cutoff_is_floored_unless_exact(spark):
    readings_df = create_readings_df(
        spark, [make_reading("a", at(seconds)) for seconds in (0, 0.25, 0.5, 0.75)]
    )
    baseline_df = create_readings_df(spark, [make_reading("a", at(0.5))])
    assert readings.readings_after_baseline(readings_df, baseline_df).count() == 3
    assert (
        readings.readings_after_baseline(readings_df, baseline_df, exact=True).count()
        == 1
    )
    assert (
        readings.readings_after_baseline(readings_df, baseline_df.limit(0)).count() == 0
    )


def test_count_for_single_station_includes_table_total(spark):
    readings_df = create_readings_df(
        spark,
        [make_reading(station, at(i)) for i, station in enumerate(["a", "a", "A"])],
    )
    assert readings.count_by_station(readings_df, "a").collect() == [("a", 2, 3)]


@pytest.mark.parametrize(
    ("normal", "flagged", "summary"),
    [
        (83_779, 105, "Normal Datapoints (99.87%): 83779 - Outliers (0.13%): 105"),
        (799, 1, "Normal Datapoints (99.88%): 799 - Outliers (0.12%): 1"),
        (39, 1, "Normal Datapoints (97.5%): 39 - Outliers (2.5%): 1"),
        (5, 0, "Normal Datapoints (100.0%): 5 - Outliers (0.0%): 0"),
        (0, 0, None),
    ],
)
def test_outlier_summary_format(spark, normal, flagged, summary):
    df = spark.range(normal + flagged).selectExpr(f"id < {flagged} AS is_outlier")
    assert outliers.outlier_summary(df).first()["summary"] == summary


def test_recency_is_zero_when_all_outliers_have_same_timestamp(spark):
    rows = [
        make_reading("a", at(), outlier=True),
        make_reading("b", at(), outlier=True),
        make_reading("c", at(9)),
    ]
    result_df = outliers.with_outlier_recency(create_readings_df(spark, rows))
    assert [row["recency"] for row in result_df.collect()] == [0.0, 0.0, None]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    rows_by_station = naive.group_by(
        load(data_dir, "scored_readings"), lambda row: row["station_id"]
    )
    profiles = rows_of(queries.approx_feature_quantiles(spark, data_dir))

    assert len(profiles) == len(rows_by_station) * len(FEATURES)
    for profile in profiles:
        rows = rows_by_station[profile["station_id"]]
        values = naive.values(rows, profile["feature"])
        assert profile["finite_count"] == len(values)
        assert profile["unusable_count"] == len(rows) - len(values)
        for column, probability in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert profile[column] in (values or [None])
            assert (
                sum(x < profile[column] for x in values)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                sum(x <= profile[column] for x in values)
                >= (probability - 0.001) * len(values) - 1
            )


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    rows_by_day = naive.group_by(load(data_dir, "scored_readings"), naive.day_of)

    def approx_station_count(rows):
        return pytest.approx(len({row["station_id"] for row in rows}), rel=0.05)

    def get_trailing_week_rows(day):
        return [
            row
            for days_ago in range(7)
            for row in rows_by_day.get(day - timedelta(days_ago), [])
        ]

    result = rows_of(queries.approx_active_stations(spark, data_dir))
    assert {row["record_date"]: row for row in result} == {
        day: {
            "record_date": day,
            "readings": len(rows),
            "active_stations": approx_station_count(rows),
            "alarmed_stations": approx_station_count(
                row for row in rows if row["is_outlier"]
            ),
            "week_stations": approx_station_count(get_trailing_week_rows(day)),
        }
        for day, rows in rows_by_day.items()
    }
