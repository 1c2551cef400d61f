"""Tests for drift detection and drift-triggered retraining."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from floorwatch.models.forest import ForestSettings
from floorwatch.models.scoring import anomaly_scores
from floorwatch.models.store import ModelStore
from floorwatch.models.training import train_model
from floorwatch.operators import drift, histograms
from floorwatch.plans import backtests, drift_history, retraining
from floorwatch.queries import drift as queries
from floorwatch.schemas import FEATURES
from floorwatch.sources.snapshots import export_snapshot
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    make_reading,
    create_readings_df,
    rows_of,
    generate_normal_readings,
    with_read_counter,
)


def compute_expected_daily_drift(baseline, current) -> list[dict]:
    return [
        dict(result, record_date=day)
        for day, rows in naive.group_by(current, naive.day_of).items()
        for result in naive.run_drift_tests(baseline, rows)
    ]


def compute_expected_rolling_drift(baseline, current) -> list[dict]:
    checks, baseline_date = [], None
    for day, rows in sorted(naive.group_by(current, naive.day_of).items()):
        results = naive.run_drift_tests(baseline, rows)
        drifted_count = sum(result["drifted"] for result in results)
        checks.append(
            {
                "record_date": day,
                "baseline_date": baseline_date,
                "max_ks": max(
                    (result["ks_statistic"] for result in results), default=None
                ),
                "drifted_features": drifted_count,
                "retrained": drifted_count > 0,
            }
        )
        if drifted_count:
            baseline, baseline_date = rows, day
    return checks


def generate_edge_case_readings(rng, count: int, days: int = 0) -> list[dict]:
    """Generate synthetic readings with ties, signed zeros, nulls, non-finite values and duplicates."""
    values = [None, math.nan, math.inf, 0.0, -0.0, *map(float, range(-20, 20))]
    rows = [
        make_reading(
            rng.choice(["a", "b", "", None]), at(i, days), *rng.choices(values, k=3)
        )
        for i in range(count)
    ]
    return rows + rows[::3]


def assert_estimates_within_tolerance(report, baseline, current):
    assert sorted(row["feature"] for row in report) == list(FEATURES)
    for row in report:
        baseline_values, current_values = (
            naive.values(rows, row["feature"]) for rows in (baseline, current)
        )
        exact = naive.distances(baseline_values, current_values)
        tolerance = 0.01 * np.std(baseline_values + current_values)
        assert (row["baseline_count"], row["current_count"]) == (
            len(baseline_values),
            len(current_values),
        )
        assert abs(row["ks_statistic"] - exact["ks_statistic"]) <= 0.002
        assert (
            abs(row["wasserstein_distance"] - exact["wasserstein_distance"])
            <= tolerance
        )


def test_drift_report(spark, data_dir):
    results = naive.run_drift_tests(*naive.load_snapshot_and_new_readings(data_dir))
    expected = [
        dict(result, any_drift=any(r["drifted"] for r in results)) for result in results
    ]
    assert_same_rows(queries.drift_report(spark, data_dir), expected)


def test_features_without_values_are_reported_as_not_drifted(spark):
    baseline_df = create_readings_df(
        spark, [make_reading("a", at(), x, None, None) for x in (1, 1, 2)]
    )
    current_df = create_readings_df(
        spark, [make_reading("a", at(), x, 5, math.nan) for x in (1, 2, 2, 3)]
    )

    humidity, noise, temperature = sorted(
        drift.drift_report(baseline_df, current_df).collect()
    )

    assert humidity[1:6] == pytest.approx((3, 4, 5 / 12, 31 / 35, 2 / 3))
    assert noise == ("noise_level", 0, 4, None, None, None, False, False)
    assert temperature == ("temperature", 0, 0, None, None, None, False, False)


def test_ks_statistic_and_wasserstein_distance(spark):
    baseline_df, current_df = (spark.range(start, start + 4) for start in (1, 3))
    assert drift.ks_statistic(baseline_df, current_df, ["id"]).collect() == [
        ("id", 4, 4, 0.5)
    ]
    assert drift.wasserstein_distance(baseline_df, current_df, ["id"]).collect() == [
        ("id", 4, 4, 2)
    ]


def test_drift_by_station(spark, data_dir):
    datasets = naive.load_snapshot_and_new_readings(data_dir)
    baseline_by_station, current_by_station = (
        naive.group_by(rows, naive.station_of) for rows in datasets
    )
    expected = [
        dict(result, station_id=station)
        for station, rows in current_by_station.items()
        for result in naive.run_drift_tests(baseline_by_station.get(station, []), rows)
    ]
    assert_same_rows(queries.drift_by_station(spark, data_dir), expected)


def test_drift_by_station_scans_each_input_three_times(spark):
    df = spark.range(40_000).selectExpr(
        "string(id % 3) AS station_id", "id AS humidity"
    )
    (baseline_df, baseline_reads), (current_df, current_reads) = (
        with_read_counter(df) for _ in range(2)
    )

    results = drift.drift_by_station(baseline_df, current_df, ["humidity"]).collect()

    assert [result["ks_statistic"] for result in results] == [0, 0, 0]
    assert baseline_reads.value == current_reads.value == 3 * 40_000


@pytest.mark.parametrize("counts", [(300, 300), (300, 0), (0, 0)])
def test_drift_for_non_null_stations_is_exact_on_edge_cases(spark, counts):
    rng = random.Random(16)
    datasets = [generate_edge_case_readings(rng, count) for count in counts]
    baseline_by_station, current_by_station = (
        naive.group_by(rows, naive.station_of) for rows in datasets
    )

    drift_df = drift.drift_by_station(
        *(create_readings_df(spark, rows) for rows in datasets)
    )

    expected = [
        dict(result, station_id=station)
        for station in current_by_station.keys() - {None}
        for result in naive.run_drift_tests(
            baseline_by_station[station], current_by_station[station]
        )
    ]
    assert_same_rows(drift_df.filter("station_id IS NOT NULL"), expected)


def test_drift_by_day(spark, data_dir):
    expected = compute_expected_daily_drift(
        *naive.load_snapshot_and_new_readings(data_dir)
    )
    assert_same_rows(queries.drift_by_day(spark, data_dir), expected)


def test_daily_distances_with_ties_crossing_cdfs_and_disjoint_ranges(spark):
    rng = random.Random(6)
    values = [60.0 if i % 3 == 0 else round(rng.gauss(60, 3), 1) for i in range(600)]
    daily_values = [
        values,
        values[::2],
        [60.0],
        [-5.0, -4.0],
        [500.0] * 3,
        [x + 0.1 for x in values],
    ]
    daily_values.append([rng.gauss(60, 9) for _ in range(900)])
    baseline = [make_reading("a", at(), x, None) for x in values]
    current = [
        make_reading("a", at(days=day), x)
        for day, xs in enumerate(daily_values)
        for x in xs
    ]

    drift_df = drift.drift_by_day(
        create_readings_df(spark, baseline), create_readings_df(spark, current)
    )

    assert_same_rows(drift_df, compute_expected_daily_drift(baseline, current))


def test_daily_wasserstein_is_exact_with_extreme_values_in_both_inputs(spark):
    rng = random.Random(12)
    extreme_rows = [make_reading("wild", at(), 1e20, -1e20)]
    baseline, current = (
        generate_normal_readings(rng, 900, warmer=shift) + extreme_rows
        for shift in (0, 2)
    )
    drift_df = drift.drift_by_day(
        create_readings_df(spark, baseline), create_readings_df(spark, current)
    )
    assert_same_rows(drift_df, compute_expected_daily_drift(baseline, current))


@pytest.mark.parametrize(
    "limit", [None, "distances.ROWS_PER_SHARD", "balance.MAX_BROADCAST_ROWS"]
)
def test_daily_distances_are_independent_of_shard_and_broadcast_limits(
    spark, monkeypatch, limit
):
    rng = random.Random(13)
    baseline, *daily_rows = (
        generate_edge_case_readings(rng, 40, day) for day in range(5)
    )
    current = sum(daily_rows, [])
    if limit:
        monkeypatch.setattr(f"floorwatch.operators.{limit}", 20)

    drift_df = drift.drift_by_day(
        create_readings_df(spark, baseline), create_readings_df(spark, current)
    )

    assert_same_rows(drift_df, compute_expected_daily_drift(baseline, current))


@pytest.mark.parametrize("counts", [(0, 0), (0, 5), (5, 0)])
def test_drift_by_day_is_empty_if_either_input_is_empty(spark, counts):
    input_dfs = (
        create_readings_df(spark, generate_normal_readings(random.Random(14), n))
        for n in counts
    )
    assert drift.drift_by_day(*input_dfs).collect() == []


def test_weekly_checks_include_all_new_rows_before_check_time(spark, data_dir):
    baseline, new_rows = naive.load_snapshot_and_new_readings(data_dir)
    monday = at(days=3)
    week = timedelta(weeks=1)
    expected = []
    stored_rows = load(data_dir, "scored_readings")
    for week_offset in {(row["record_time"] - monday) // week for row in stored_rows}:
        checked_at = monday + (week_offset + 1) * week
        rows = [row for row in new_rows if row["record_time"] < checked_at]
        results = {
            result["feature"]: result
            for result in naive.run_drift_tests(baseline, rows)
        }
        status = (
            "drift"
            if any(result["drifted"] for result in results.values())
            else "no_drift"
        )
        for feature in FEATURES:
            defaults = dict.fromkeys(retraining.DRIFT_METRICS) | {
                "current_count": 0,
                "drifted": False,
            }
            defaults |= {
                "feature": feature,
                "baseline_count": len(naive.values(baseline, feature)),
            }
            check = {
                "checked_at": checked_at,
                "status": status if rows else "no_new_data",
            }
            expected.append(results.get(feature, defaults) | check)
    assert_same_rows(queries.drift_check_history(spark, data_dir), expected)


def test_check_status_requires_no_extra_scan(spark):
    df = create_readings_df(spark, generate_normal_readings(random.Random(15), 20))
    (daily_df, daily_reads), (as_of_df, as_of_reads) = (
        with_read_counter(df) for _ in range(2)
    )

    drift.drift_by_day(df, daily_df).collect()
    drift.drift_as_of(df, as_of_df, [at(days=1)]).collect()

    assert as_of_reads.value == daily_reads.value


@pytest.mark.parametrize("baseline_rows", [0, 30])
def test_readings_without_finite_values_count_as_new_data(spark, baseline_rows):
    baseline = [make_reading("a", at(-i)) for i in range(baseline_rows)]
    # Synthetic data: a duplicated row with no finite values, a null timestamp and shifted humidity.
    current = 2 * [make_reading(None, at(1), None, math.nan, math.inf)] + [
        make_reading("a", None)
    ]
    current += 30 * [make_reading("a", at(2), 90.0, None, None)]

    checks_df = drift.drift_as_of(
        create_readings_df(spark, baseline),
        create_readings_df(spark, current),
        [at(1), at(2), at(3)],
    )

    statuses = ["no_new_data", "no_drift", "drift" if baseline_rows else "no_drift"]
    assert [row[1:5] for row in sorted(checks_df.collect())] == [
        (
            feature,
            status,
            baseline_rows,
            30 if (check_index, feature) == (2, "humidity") else 0,
        )
        for check_index, status in enumerate(statuses)
        for feature in FEATURES
    ]


def test_check_reports_no_new_data_for_empty_inputs(spark):
    empty_df = create_readings_df(spark, [])
    assert [
        row[1:]
        for row in sorted(drift.drift_as_of(empty_df, empty_df, [at()]).collect())
    ] == [
        (feature, "no_new_data", 0, 0, None, None, None, False) for feature in FEATURES
    ]


def test_rerunning_check_is_idempotent_and_preserves_other_reports(spark, tmp_path):
    snapshot_path, table_path, reports_path = (
        f"{tmp_path}/{name}" for name in ("snapshot", "table", "reports")
    )
    baseline = [make_reading("a", at(-i), x) for i, x in enumerate((1, 1, 2))]
    new_rows = [
        make_reading("a", at(i), x) for i, x in enumerate((1, 2, 2, 3, 9), start=1)
    ]
    export_snapshot(create_readings_df(spark, baseline), snapshot_path)
    create_readings_df(spark, baseline + new_rows).write.parquet(table_path)

    drift_history.run_drift_checks(
        spark, table_path, snapshot_path, [at(5)], reports_path
    )
    reports = drift_history.run_drift_checks(
        spark, table_path, snapshot_path, [at(1), at(5)], reports_path
    )

    empty_check, populated_check = sorted(
        reports.read().filter("feature = 'humidity'").collect()
    )
    assert empty_check[2:] == ("no_new_data", 3, 0, None, None, None, False)
    assert populated_check[2:] == pytest.approx(
        ("no_drift", 3, 4, 5 / 12, 31 / 35, 2 / 3, False)
    )


def test_approx_distances_are_within_tolerance(spark, data_dir):
    report = rows_of(queries.approx_drift_report(spark, data_dir))
    assert_estimates_within_tolerance(
        report, *naive.load_snapshot_and_new_readings(data_dir)
    )


def test_approx_distances_handle_outliers_stuck_sensors_and_constant_features(spark):
    rng = random.Random(7)
    baseline = [
        make_reading("a", at(), rng.gauss(60, 3), rng.gauss(50, 3))
        for _ in range(20_000)
    ]
    current = [make_reading("a", at(), rng.gauss(60.2, 3), 50.0) for _ in range(20_000)]
    current += [make_reading("a", at(), 10.0**power) for power in range(3, 9)]

    report_df = histograms.approx_drift_report(
        create_readings_df(spark, baseline), create_readings_df(spark, current)
    )

    assert_estimates_within_tolerance(rows_of(report_df), baseline, current)


def test_rolling_backtest_matches_sequential_baseline_updates(spark, data_dir):
    expected = compute_expected_rolling_drift(
        *naive.load_snapshot_and_new_readings(data_dir)
    )
    assert_same_rows(queries.rolling_drift_backtest(spark, data_dir), expected)


def test_walk_forward_retraining_matches_sequential_training(spark):
    rng = random.Random(8)
    settings = ForestSettings(n_estimators=50, contamination=0.01)
    baseline = generate_normal_readings(rng, 500, days=-1)
    daily_rows = [
        generate_normal_readings(rng, 400, day, shift)
        for day, shift in enumerate([0, 8, 8])
    ]
    current = [*sum(daily_rows, []), make_reading("dead", at(days=3), None, None, None)]

    backtest_df = backtests.walk_forward_retraining(
        create_readings_df(spark, baseline),
        create_readings_df(spark, current),
        settings,
        alpha=1e-4,
    )

    initial_model = train_model(create_readings_df(spark, baseline), settings).model
    retrained_model = train_model(
        create_readings_df(spark, daily_rows[1]), settings
    ).model
    alert_counts = [
        anomaly_scores(create_readings_df(spark, rows), model)
        .filter("is_outlier")
        .count()
        for rows, model in zip(
            [*daily_rows, daily_rows[2]],
            [initial_model, initial_model, initial_model, retrained_model],
        )
    ]
    retrained_on = at(days=1).date()
    assert [row[1:] for row in sorted(backtest_df.drop("max_ks").collect())] == [
        (None, 400, alert_counts[0], alert_counts[0], False),
        (None, 400, alert_counts[1], alert_counts[1], True),
        (retrained_on, 400, alert_counts[3], alert_counts[2], False),
        (retrained_on, 0, 0, 0, False),
    ]
    assert alert_counts[3] < alert_counts[2] / 3


def test_drift_check_retrains_with_active_model_settings(spark, data_dir):
    baseline, new_rows = naive.load_snapshot_and_new_readings(data_dir)
    drifted_features = [
        r["feature"] for r in naive.run_drift_tests(baseline, new_rows) if r["drifted"]
    ]
    models = naive.SavedModels(data_dir)
    active_run = models.runs[models.active]
    training_row_count = len(naive.filter_finite_rows(new_rows))

    (check,) = rows_of(queries.drift_check_and_retrain(spark, data_dir))

    training_stats = {
        "training_rows": training_row_count,
        "n_estimators": active_run["n_estimators"],
        "outlier_rows": math.ceil(
            active_run["contamination"] * (training_row_count - 1)
        ),
    }
    assert (check.pop("model_id") != models.active) == bool(drifted_features)
    assert check == {
        "status": "retrained" if drifted_features else "no_drift",
        "new_rows": len(new_rows),
        "drifted_features": ",".join(drifted_features),
        "previous_model_id": models.active,
        **(training_stats if drifted_features else dict.fromkeys(training_stats)),
    }


@pytest.mark.parametrize(
    ("change", "status"),
    [
        (lambda rows: [], "no_new_data"),
        (lambda rows: rows, "no_drift"),
        (
            lambda rows: [dict(r, humidity=0, noise_level=None) for r in rows],
            "no_training_rows",
        ),
    ],
)
def test_active_model_is_unchanged_without_retraining(
    spark, awkward_dir, tmp_path, change, status
):
    store = ModelStore(spark, str(tmp_path), base=awkward_dir)
    rows = generate_normal_readings(random.Random(9), 100)

    check = retraining.retrain_on_drift(
        create_readings_df(spark, rows), create_readings_df(spark, change(rows)), store
    )

    assert (check.status, check.model_id) == (status, "c")
    assert not list(tmp_path.iterdir())


def test_empty_store_trains_fallback_model_and_updates_baseline(spark, tmp_path):
    rng = random.Random(10)
    store = ModelStore(spark, f"{tmp_path}/models")
    baseline = generate_normal_readings(rng, 200)
    new_rows = generate_normal_readings(rng, 200, days=1, warmer=5)
    snapshot_path = f"{tmp_path}/snapshot"
    table_path = f"{tmp_path}/table"
    export_snapshot(create_readings_df(spark, baseline), snapshot_path)
    create_readings_df(spark, baseline + new_rows).write.parquet(table_path)

    first, second = (
        retraining.drift_check_and_retrain(
            spark, table_path, snapshot_path, store, moving_baseline=True
        )
        for _ in range(2)
    )

    assert (first.status, first.previous_model_id, first.n_estimators) == (
        "retrained",
        None,
        100,
    )
    assert [result["feature"] for result in first.report] == list(FEATURES)
    assert store.load_model().threshold == 0.5
    assert store.run(first.model_id)["metrics"]["temperature_ks_p_value"] == 0
    assert (second.status, second.model_id) == ("no_new_data", first.model_id)
    reports_df = drift_history.DriftReports(
        spark, f"{store.location}/drift_reports"
    ).read()
    assert [row["status"] for row in sorted(reports_df.collect())] == 3 * [
        "drift"
    ] + 3 * ["no_new_data"]
