"""Tests for isolation forest and PCA fitting, and the jobs that use them."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorwatch.models import scoring
from floorwatch.models.estimator import IsolationForest
from floorwatch.models.forest import ForestSettings, fit_isolation_forest
from floorwatch.models.pca import fit_pca
from floorwatch.models.scaler import fit_scaler
from floorwatch.models.store import ModelStore
from floorwatch.models.training import TooFewReadingsError, train_model
from floorwatch.operators import balance
from floorwatch.plans.training import (
    load_station_models,
    record_training,
    train_station_models,
)
from floorwatch.queries import tables, training
from floorwatch.schemas import FEATURES, READING_KEY
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    select_columns,
    make_reading,
    create_readings_df,
    rows_of,
    generate_normal_readings,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=120, contamination=0.01)


def join_source_features(result_df, source_rows) -> list[dict]:
    """Join result rows to their source features on the reading key, asserting a one-to-one match."""
    rows_by_key = {
        (row["station_id"], row["record_time"]): row for row in rows_of(result_df)
    }
    assert len(rows_by_key) == len(source_rows) == result_df.count()
    return [
        row | rows_by_key[row["station_id"], row["record_time"]] for row in source_rows
    ]


def compute_reference_scores(rows, trees=300) -> np.ndarray:
    points = naive.standardize(naive.to_feature_matrix(rows))
    nodes = naive.grow_forest(points, trees, random.Random(0))
    return naive.compute_anomaly_scores(nodes, points, min(256, len(rows)))


def assert_matches_reference_forest(rows, within: float, trees=300) -> np.ndarray:
    scores = np.array([row["anomaly_score"] for row in rows])
    assert np.abs(scores - compute_reference_scores(rows, trees)).mean() < within
    points = list(map(tuple, naive.to_feature_matrix(rows)))
    assert len(set(zip(points, scores))) == len(set(points))
    return scores


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    rows = [make_reading("a", at(i), float(i), 0.1) for i in (1, 2, 3)] + [
        make_reading("a", at(), None, 9.0)
    ]
    feature_stats = {
        row["feature"]: row
        for row in fit_scaler(create_readings_df(spark, rows)).collect()
    }
    assert feature_stats["humidity"][1:] == pytest.approx((3, 2, math.sqrt(2 / 3)))
    assert feature_stats["noise_level"][1:] == (3, 0.1, 1)


def test_extreme_reading_is_flagged_without_scaler_overflow(spark):
    rows = [
        make_reading("wild", at(), 1e200),
        *generate_normal_readings(random.Random(3), 99),
    ]
    run = train_model(create_readings_df(spark, rows), SMALL_FOREST_SETTINGS)
    assert run.model.scaler.scales[0] == pytest.approx(1e198 * math.sqrt(99))
    assert np.isfinite(run.pca.axes).all()
    assert [row["station_id"] for row in run.scored.filter("is_outlier").collect()] == [
        "wild"
    ]


def test_forest_trees_are_well_formed(spark, sample_dir):
    sample_size = min(
        256, len(naive.filter_finite_rows(load(sample_dir, "training_snapshot")))
    )
    nodes = rows_of(training.fit_isolation_forest(spark, sample_dir))
    sizes = {(node["tree_no"], node["node_no"]): node["size"] for node in nodes}
    internal_nodes = [
        (node["tree_no"], node["node_no"])
        for node in nodes
        if node["split"] is not None
    ]

    assert [sizes[tree, 1] for tree in range(1000)] == [sample_size] * 1000
    assert len(nodes) == len(sizes) == 1000 + 2 * len(internal_nodes)
    assert all(
        sizes[t, n] == sizes[t, 2 * n] + sizes[t, 2 * n + 1] for t, n in internal_nodes
    )
    assert len({node["split"] for node in nodes if node["node_no"] == 1}) == 1000


def test_tree_sampling_is_uniform_and_independent_of_row_order(spark):
    # Humidity is 1 in the last 20% of rows and 0 elsewhere, so a root's right child counts the sampled 1s.
    readings_df = spark.range(100_000).selectExpr(
        "'busy' AS station_id",
        "timestamp_seconds(id) AS record_time",
        "double(id >= 80000) AS humidity",
        "0D AS noise_level",
        "0D AS temperature",
    )
    nodes = rows_of(fit_isolation_forest(readings_df, SMALL_FOREST_SETTINGS))

    right_child_sizes = np.array(
        [node["size"] for node in nodes if node["node_no"] == 3]
    )
    assert right_child_sizes.mean() == pytest.approx(256 / 5, rel=0.04)
    assert right_child_sizes.std() == pytest.approx(
        math.sqrt(256 * 0.2 * 0.8), rel=0.25
    )
    assert_same_rows(
        fit_isolation_forest(readings_df.repartition(7), SMALL_FOREST_SETTINGS), nodes
    )


def test_tree_sampling_is_uniform_with_many_duplicate_rows(spark):
    readings_df = spark.range(90_000).selectExpr(
        "'busy' AS station_id",
        "timestamp_seconds(least(id, 60000)) AS record_time",
        "double(id >= 60000) AS humidity",
        "0D AS noise_level",
        "0D AS temperature",
    )
    nodes = rows_of(fit_isolation_forest(readings_df, SMALL_FOREST_SETTINGS))
    right_child_sizes = [node["size"] for node in nodes if node["node_no"] == 3]
    assert len(right_child_sizes) == SMALL_FOREST_SETTINGS.n_estimators
    assert np.mean(right_child_sizes) == pytest.approx(256 / 3, rel=0.04)


def test_initial_training_flags_outliers_at_contamination_rate(spark, data_dir):
    source_rows = naive.filter_finite_rows(load(data_dir, "training_snapshot"))
    rows = join_source_features(
        training.train_initial_model(spark, data_dir), source_rows
    )

    scores = assert_matches_reference_forest(rows, within=0.01)
    (threshold,) = {row["threshold"] for row in rows}
    assert threshold == pytest.approx(np.quantile(scores, 0.99875), abs=1e-12)
    assert [row["label"] for row in rows] == list(
        np.where(scores > threshold, "Outlier", "Normal")
    )
    assert (scores > threshold).sum() <= math.ceil(0.00125 * (len(rows) - 1))


def test_recorded_run_reloads_and_detects_held_out_anomalies(spark, tmp_path):
    rng = random.Random(4)
    store = ModelStore(spark, str(tmp_path))
    run = train_model(
        create_readings_df(spark, generate_normal_readings(rng, 2000)),
        SMALL_FOREST_SETTINGS,
    )
    assert record_training(store, run, "trial") == math.ceil(0.01 * 1999)

    model = store.load_model()
    run_record = store.run(run.model.model_id)
    assert (model.settings, run_record["run_name"]) == (SMALL_FOREST_SETTINGS, "trial")
    assert run_record["started_at"] < run_record["ended_at"]
    assert run_record["params"]["pca_components"] == "3"
    assert run_record["metrics"] == {"normal_count": 1980, "outlier_count": 20}
    assert (
        run_record["summary"] == "Normal Datapoints (99.0%): 1980 - Outliers (1.0%): 20"
    )
    assert store.run_history().first()[4:10] == (120, 0.01, 42, 1980, 20, 1.0)
    training_df = store.training_rows(model.model_id)
    assert {"pca1", "pca2", "pca3", "label"} < set(training_df.columns)
    assert training_df.filter(model.score() == F.col("anomaly_score")).count() == 2000

    held_out_rows = [
        make_reading("faulty", at(), 5.2, 17.5, 22.9),
        *generate_normal_readings(rng, 1000),
    ]
    outliers_df = scoring.anomaly_scores(
        create_readings_df(spark, held_out_rows), model
    ).filter("is_outlier")
    station_ids = [row["station_id"] for row in outliers_df.collect()]
    assert "faulty" in station_ids
    assert len(station_ids) < 25


def test_training_requires_at_least_one_valid_reading(spark):
    with pytest.raises(TooFewReadingsError):
        train_model(
            create_readings_df(spark, [make_reading("a", at(), None)]),
            SMALL_FOREST_SETTINGS,
        )
    scored_row = train_model(
        create_readings_df(spark, [make_reading("a", at())]), SMALL_FOREST_SETTINGS
    ).scored.first()
    assert (scored_row["anomaly_score"], scored_row["is_outlier"]) == (0.5, False)


@pytest.mark.parametrize(
    "settings", [{"n_estimators": 0}, {"contamination": 1.5}, {"n_estimators": 10**6}]
)
def test_invalid_forest_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)


def test_fallback_model_flags_scores_above_one_half(spark, data_dir):
    source_rows = naive.filter_finite_rows(
        naive.load_snapshot_and_new_readings(data_dir)[1]
    )
    rows = join_source_features(
        training.train_fallback_model(spark, data_dir), source_rows
    )

    scores = assert_matches_reference_forest(rows, within=0.02)
    assert [row["is_outlier"] for row in rows] == list(scores > 0.5)


def test_bootstrap_preserves_all_readings_and_scores_valid_rows(spark, awkward_dir):
    source_rows = load(awkward_dir, "scored_readings")
    rows = rows_of(tables.bootstrap_scored_table(spark, awkward_dir))

    input_cols = (*READING_KEY, *FEATURES)
    assert_same_rows(
        select_columns(rows, *input_cols),
        select_columns(source_rows, *input_cols),
        tolerance=0,
    )
    valid_rows = naive.filter_finite_rows(rows)
    assert valid_rows == [
        row for row in rows if row["model_id"] or row["is_outlier"] is not None
    ]
    assert len({row["model_id"] for row in valid_rows}) == 1
    scores = compute_reference_scores(valid_rows)
    outlier_scores = scores[[row["is_outlier"] for row in valid_rows]]
    assert len(outlier_scores) == math.ceil(0.00125 * (len(valid_rows) - 1))
    assert outlier_scores.min() >= np.quantile(scores, 0.99875) - 0.05


def test_bootstrap_loads_table_with_no_valid_readings(spark, tmp_path):
    rows = [
        make_reading("a", at(), None),
        make_reading("b", at(), math.nan, outlier=True),
    ]
    create_readings_df(spark, rows).write.parquet(f"{tmp_path}/scored_readings.parquet")
    unscored_rows = [dict(row, is_outlier=None, model_id=None) for row in rows]
    assert_same_rows(tables.bootstrap_scored_table(spark, str(tmp_path)), unscored_rows)


def test_each_station_is_scored_by_its_own_model(spark, data_dir):
    rows_by_station = naive.group_by(
        naive.filter_finite_rows(load(data_dir, "scored_readings")), naive.station_of
    )
    source_rows = [
        row for rows in rows_by_station.values() if len(rows) > 1 for row in rows
    ]
    scored_rows = join_source_features(
        training.train_station_models(spark, data_dir), source_rows
    )

    for rows in naive.group_by(scored_rows, naive.station_of).values():
        scores = assert_matches_reference_forest(rows, within=0.03, trees=150)
        (threshold,) = {row["threshold"] for row in rows}
        assert threshold == pytest.approx(np.quantile(scores, 0.99875), abs=1e-12)
        assert [row["is_outlier"] for row in rows] == list(scores > threshold)


def test_sharded_and_broadcast_station_scores_match(spark, tmp_path, monkeypatch):
    readings_df = create_readings_df(
        spark, generate_normal_readings(random.Random(5), 900)
    )
    with monkeypatch.context() as patch:
        patch.setattr(scoring, "MAX_BROADCAST_NODES", 0)
        patch.setattr(balance, "ROWS_PER_SHARD", 100)
        sharded_rows = rows_of(
            train_station_models(readings_df, f"{tmp_path}/all").drop("threshold")
        )

    broadcast_scored_df = load_station_models(spark, f"{tmp_path}/all").score(
        readings_df
    )
    assert_same_rows(
        broadcast_scored_df.select(*sharded_rows[0]), sharded_rows, tolerance=0
    )
    single_station_df = train_station_models(
        readings_df.filter("station_id = 's2'"), f"{tmp_path}/one"
    )
    assert_same_rows(
        single_station_df.drop("threshold"),
        [r for r in sharded_rows if r["station_id"] == "s2"],
    )


def test_large_model_set_is_scored_in_groups_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    models = ModelStore(spark, awkward_dir).load_models()
    readings_df = create_readings_df(
        spark, [make_reading("a", at(), model=key) for key in ("007", "b", "c", "?")]
    )
    expected = rows_of(models.score(readings_df))
    monkeypatch.setattr(
        scoring, "MAX_BROADCAST_NODES", models.only(["007"]).nodes.count()
    )
    monkeypatch.delattr(scoring, "Shards")

    grouped_models = replace(models, rows_of=F.col("model_id").isin)

    assert [keys for keys, _ in grouped_models.groups] == [["007"], ["b", "c"]]
    assert_same_rows(grouped_models.score(readings_df), expected, tolerance=0)


def test_estimator_accepts_arbitrary_numeric_columns(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 7 AS x", "if(id = 9, 500, id % 11) AS y"
    )
    estimator = IsolationForest(
        inputCols=["x", "y"], idCols=["id"], contamination=0.002
    )

    fitted = estimator.fit(df, {estimator.numTrees: 30})

    assert fitted.model.forest.trees == 30
    assert [
        row["id"] for row in fitted.transform(df).filter("is_outlier").collect()
    ] == [9]


def compute_reference_pca(rows):
    points = naive.standardize(naive.to_feature_matrix(rows))
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    return axes, singular_values**2 / (singular_values**2).sum(), points @ axes.T


def test_principal_axes_match_reference_svd(spark, data_dir):
    axes, variance_ratios, _ = compute_reference_pca(
        naive.filter_finite_rows(load(data_dir, "scored_readings"))
    )
    components = sorted(training.fit_pca(spark, data_dir).collect())
    np.testing.assert_allclose(
        components, np.column_stack([[1, 2, 3], axes, variance_ratios]), atol=1e-8
    )


def test_pca_axes_are_orthonormal_for_constant_features(spark):
    pca = fit_pca(
        create_readings_df(spark, [make_reading("a", at(i), 0.1) for i in range(7)])
    )
    np.testing.assert_allclose(
        np.dot(pca.axes, np.transpose(pca.axes)), np.eye(3), atol=1e-12
    )
    assert sum(pca.variance_ratios) == pytest.approx(1)


def test_snapshot_projection(spark, data_dir):
    source_rows = naive.filter_finite_rows(load(data_dir, "training_snapshot"))
    rows = join_source_features(
        training.explore_snapshot_pca(spark, data_dir), source_rows
    )
    projected = [[row["pc1"], row["pc2"]] for row in rows]
    np.testing.assert_allclose(
        projected, compute_reference_pca(source_rows)[2][:, :2], atol=1e-8
    )


def test_anomaly_projection_and_recency(spark, data_dir):
    source_rows = naive.filter_finite_rows(load(data_dir, "scored_readings"))
    outlier_times = [row["record_time"] for row in source_rows if row["is_outlier"]]
    min_time = min(outlier_times)
    time_span = max(outlier_times) - min(outlier_times)
    expected = [
        dict(row, pca1=x, pca2=y, pca3=z)
        | {
            "recency": (
                (row["record_time"] - min_time) / time_span
                if row["is_outlier"]
                else None
            )
        }
        for row, (x, y, z) in zip(
            source_rows, compute_reference_pca(source_rows)[2].tolist()
        )
    ]
    result_df = training.project_anomalies(spark, data_dir)
    assert_same_rows(
        result_df, select_columns(expected, *result_df.columns), tolerance=1e-8
    )


def test_density_grid_counts_all_valid_readings(spark, data_dir):
    source_rows = naive.filter_finite_rows(load(data_dir, "scored_readings"))
    cells = map(tuple, np.floor(compute_reference_pca(source_rows)[2][:, :2] / 0.25))
    expected = [
        (
            *cell,
            *(
                sum(row["is_outlier"] is v for _, row in rows)
                for v in (False, True, None)
            ),
        )
        for cell, rows in naive.group_by(
            zip(cells, source_rows), lambda pair: pair[0]
        ).items()
    ]
    assert sorted(training.pca_density_grid(spark, data_dir).collect()) == sorted(
        expected
    )
