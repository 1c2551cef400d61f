"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from floorwatch.models.store import ModelStore
from floorwatch.operators.messages import get_valid_readings
from floorwatch.operators.ordering import (
    MAX_RANGES,
    RANGE,
    with_running_totals,
    with_bucket_index,
)
from floorwatch.operators.stations import sensor_faults
from floorwatch.queries import dashboard, drift, outliers, readings, scoring
from floorwatch.sources.dataset import read_table
from tests.support import at, make_reading, create_readings_df


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_outliers_count_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(outliers.outliers_count(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<record_time:timestamp,is_outlier:boolean>" in plan
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(record_time.*is_outlier,true", plan
    )


def test_panel_pushes_down_metric_filter(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.cluster_health(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters:.*In\(metric", plan)


def test_dashboard_view_pushes_down_time_range_filter(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.dashboard_view(spark, sample_dir), "formatted")
    assert (
        len(re.findall(r"PushedFilters:.*GreaterThan\(ts.*LessThanOrEqual\(ts", plan))
        == 2
    )


def test_latest_anomalies_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(outliers.latest_anomalies(spark, sample_dir))
    per_station_plan = plan_of(outliers.latest_anomalies_per_station(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", per_station_plan)


def test_messages_are_parsed_and_scored_once_without_shuffle(
    spark, sample_dir, plan_of
):
    model = ModelStore(spark, sample_dir).load_model()
    valid_df = get_valid_readings(read_table(spark, sample_dir, "sensor_messages"))
    plan = plan_of(valid_df.withColumn("score", model.score()))
    operations = ("regexp_extract_all", "ArrowEvalPython", "Exchange")
    assert list(map(plan.count, operations)) == [1, 1, 0]


@pytest.mark.parametrize(
    "query",
    [
        outliers.outliers_count_requests,
        outliers.latest_anomalies_requests,
        readings.count_by_station,
        readings.station_silences,
        scoring.stale_model_audit,
        drift.drift_by_day,
    ],
)
def test_as_of_lookups_and_totals_avoid_cross_join(spark, awkward_dir, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, awkward_dir)))


def test_baseline_is_replicated_per_day_only_after_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(drift.drift_by_day(spark, sample_dir))
    assert not re.search(rf"Exchange hashpartitioning\({RANGE}#\d+, record_date", plan)
    assert list(map(plan.count, ("Sort [", "Window ["))) == [1, 1]


def test_run_detection_sorts_once_per_period_without_aggregation(spark, plan_of):
    readings_df = create_readings_df(
        spark, [make_reading("a", at(second)) for second in range(3)]
    )
    plan = plan_of(sensor_faults(readings_df))
    assert list(map(plan.count, ("Exchange", "Sort [", "Aggregate"))) == [3, 3, 0]


def test_plan_executes_with_max_ranges(spark):
    df = spark.range(0, 4 * MAX_RANGES, 997).selectExpr(
        "id", "'s' AS station", "1 AS one"
    )
    bounds = [{"id": 4 * i, "station": "s"} for i in range(MAX_RANGES)]
    ranged_df = with_bucket_index(df, ["id", "station"], bounds, RANGE)
    for row in with_running_totals(ranged_df, ["one"], ["id"]).collect():
        assert (row[RANGE], row["one_so_far"]) == (
            row["id"] // 4 + 1,
            row["id"] // 997 + 1,
        )
