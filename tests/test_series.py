"""Tests for metric time series and the dashboard."""

import pytest

from floorwatch.operators import panels, series, views
from floorwatch.plans.dashboard import PANELS, dashboard_refresh, read_dashboard
from floorwatch.queries import dashboard
from floorwatch.schemas import DASHBOARD_PANELS_SCHEMA, METRIC_SAMPLES_SCHEMA
from floorwatch.sources.dataset import read_table
from floorwatch.sources.local import create_local_dataframe
from tests import naive
from tests.support import assert_same_rows, at, make_panel, rows_of


def create_counter_samples_df(spark, points, labels=({},)):
    rows = [
        {"metric": "x_total", "labels": label_set, "ts": ts, "value": value}
        for label_set in labels
        for ts, value in points
    ]
    return create_local_dataframe(spark, rows, METRIC_SAMPLES_SCHEMA)


def test_counter_rates_handle_reset(spark):
    samples_df = create_counter_samples_df(
        spark, list(zip(map(at, range(20, 70, 10)), [0, 10, 30, 5, 25]))
    )
    (row,) = rows_of(series.counter_rates(samples_df))
    assert (row["step_time"], row["rate"], row["instant_rate"]) == (at(60), 1.375, 2)


def test_counter_increase_accumulates_across_minutes_and_days(spark):
    points = [
        (at(-1), 5),
        (at(), 7),
        (at(1), 1),
        (at(90), 4),
        (at(days=3), 2),
        (at(days=9), 12),
    ]
    (row,) = series.counter_increase(create_counter_samples_df(spark, points)).collect()
    assert (row["samples"], row["resets"], row["increase"]) == (6, 2, 18)


def test_label_sets_with_same_string_form_are_distinct_series(spark):
    samples_df = create_counter_samples_df(
        spark, [(at(), 1)], labels=[{"a": "1,b=2"}, {"a": "1", "b": "2"}]
    )
    assert series.reduce_series(samples_df).count() == 2


def test_dashboard_matches_panels_computed_from_raw_samples(spark, awkward_dir):
    written_points = rows_of(dashboard.dashboard_refresh(spark, awkward_dir))
    points_by_panel = naive.group_by(written_points, lambda point: point["panel"])
    samples_df = read_table(spark, awkward_dir, "metric_samples")

    assert len(points_by_panel) == len(PANELS)
    for panel in PANELS:
        assert_same_rows(
            panel.points(samples_df), points_by_panel[panel.table.__name__]
        )
    brokers_online = [
        p for p in points_by_panel["cluster_health"] if p["measure"] == "brokers_online"
    ]
    assert {
        (p["job"], p["step_time"]): (p["value"], p["band"]) for p in brokers_online
    } == {
        (row["job"], row["step_time"]): (row["brokers_online"], row["broker_band"])
        for row in rows_of(panels.cluster_health(samples_df))
    }


def test_dashboard_points_match_hand_computed_values(spark, tmp_path):
    def make_sample(metric, instance, second, value):
        labels = {"job": "east", "instance": instance}
        return {"metric": metric, "labels": labels, "ts": at(second), "value": value}

    rows = [
        make_sample("broker_leader_count", "one", 0, 3),
        make_sample("broker_leader_count", "two", -9, 1),
    ]
    rows += [make_sample("broker_partition_count", "one", -20, 12)]
    rows += [make_sample("broker_under_replicated", "two", -30, 5)]
    dashboard_refresh(
        create_local_dataframe(spark, rows, METRIC_SAMPLES_SCHEMA), str(tmp_path)
    )

    points = {
        (point["measure"], point["legend"]): (point["value"], point["band"])
        for point in rows_of(read_dashboard(spark, str(tmp_path)))
        if point["step_time"] == at()
    }
    assert points["brokers_online", ""] == (2, "amber")
    assert points["under_replicated", ""] == (5, "red")
    assert points["leader_percent", "instance=one"] == (25, None)


@pytest.mark.parametrize(
    ("choices", "start", "end", "expected"),
    [
        ({}, None, None, {60: 20, 120: 60, 180: 66}),
        ({"job": "e.*", "topic": "none"}, None, None, {60: 10, 120: 30, 180: 33}),
        ({"job": "e"}, None, None, {}),
        ({"job": "east"}, at(90), at(200), {120: 30, 180: 3}),
    ],
)
def test_view_applies_label_filters_and_computes_increase_over_time_range(
    spark, choices, start, end, expected
):
    points = [(at(30), 0), (at(60), 10), (at(120), 30), (at(180), 3)]
    samples_df = create_counter_samples_df(
        spark, points, labels=[{"job": "east"}, {"job": "west"}]
    )
    panel_definitions = [make_panel("x_total", "increase", 5, selectors=["job"])]
    curves_df = views.dashboard_curves(
        samples_df,
        create_local_dataframe(spark, panel_definitions, DASHBOARD_PANELS_SCHEMA),
        choices,
        start,
        end,
    )
    totals = rows_of(curves_df.groupBy("step_time").sum("value"))
    totals_by_step = {point["step_time"]: point["sum(value)"] for point in totals}
    assert totals_by_step == {at(second): value for second, value in expected.items()}
