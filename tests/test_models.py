"""Tests for model persistence, promotion and evaluation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorwatch.models import evaluation
from floorwatch.models.store import (
    MAX_SCHEDULED_PROMOTIONS,
    ModelNotFoundError,
    ModelStore,
)
from floorwatch.plans.training import record_evaluations
from floorwatch.queries import scoring, training
from floorwatch.schemas import FEATURES
from floorwatch.sources.dataset import read_table, table_path
from floorwatch.sources.folders import READ_ERRORS
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    select_columns,
    create_readings_df,
    rows_of,
)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture
def parts(spark, awkward_dir):
    table_names = ("model_runs", "model_scalers", "model_nodes")
    return [read_table(spark, awkward_dir, name) for name in table_names]


def test_load_model_raises_on_empty_store(store):
    with pytest.raises(ModelNotFoundError, match="holds no model"):
        store.load_model()


def test_recording_runs_and_promotions_is_idempotent(spark, store, parts, awkward_dir):
    for _ in range(2):
        store.record_runs(*parts)
        store.record_promotions(read_table(spark, awkward_dir, "model_promotions"))
    assert_same_rows(
        store.inventory(), rows_of(ModelStore(spark, awkward_dir).inventory())
    )


def test_partially_written_run_cannot_be_loaded_or_promoted(
    spark, store, parts, awkward_dir
):
    runs_df, scalers_df, nodes_df = parts
    failing_df = scalers_df.withColumn(
        "mean", F.raise_error(F.lit("stopped midway")).cast("double")
    )
    with pytest.raises(Exception, match="stopped midway"):
        store.record_runs(runs_df, failing_df, nodes_df)

    for operation in (store.load_model, store.promote_model):
        with pytest.raises(ModelNotFoundError):
            operation("b")
    with pytest.raises(ModelNotFoundError):
        store.record_promotions(read_table(spark, awkward_dir, "model_promotions"))

    store.record_runs(*parts)
    assert (
        len(store.load_model("b").forest.nodes)
        == nodes_df.filter("model_id = 'b'").count()
    )


def test_active_model_follows_default_promotions_and_rollbacks(store, parts, tmp_path):
    store.record_runs(*parts)
    assert (store.active_model_id(), store.active_model_id(default="c")) == ("007", "c")

    for day, model_id in enumerate(["b", "c", "b"]):
        store.promote_model(model_id, at(days=day))
    assert (store.load_model().model_id, store.previous_model_id()) == ("b", "c")
    assert store.schedule().model_ids == ("007", "b", "c", "b")

    # Simulate corrupt files in the promotion history.
    for promotion_id, expected_model_id in [(1, "b"), (3, "c"), (2, "007")]:
        next(tmp_path.rglob(f"promotion_id={promotion_id}/*.parquet")).write_bytes(
            b"not parquet"
        )
        assert store.active_model_id() == expected_model_id
    store.promote_model("c")
    assert store.active_model_id() == "c"


def test_promotion_schema_mismatch_is_not_skipped_as_corruption(spark, store, parts):
    store.record_runs(*parts)
    wrong_schema_df = spark.sql("SELECT 1L AS promotion_id, array(1) AS model_id")
    wrong_schema_df.write.parquet(table_path(store.location, "model_promotions"))
    with pytest.raises(READ_ERRORS):
        store.active_model_id()


def test_active_model_loads_when_history_exceeds_schedule_limit(spark, store, parts):
    store.record_runs(*parts)
    promotions_df = spark.range(2 * MAX_SCHEDULED_PROMOTIONS).selectExpr(
        "id AS promotion_id",
        "if(id % 2 = 0, 'c', 'b') AS model_id",
        "now() AS promoted_at",
    )
    promotions_df.write.parquet(table_path(store.location, "model_promotions"))
    assert (store.load_model().model_id, store.previous_model_id()) == ("b", "c")


def test_run_history_counts_predictions_per_model(spark, data_dir):
    models = naive.SavedModels(data_dir)
    finite_rows = naive.filter_finite_rows(load(data_dir, "training_snapshot"))
    expected = []
    for model_id, run in models.runs.items():
        outlier_count = int(
            (
                models.scores(model_id, naive.to_feature_matrix(finite_rows))
                > run["threshold"]
            ).sum()
        )
        counts = {
            "normal_datapoints": len(finite_rows) - outlier_count,
            "outlier_datapoints": outlier_count,
        }
        expected.append(
            run | counts | {"outlier_percent": 100 * outlier_count / len(finite_rows)}
        )
    history_df = training.model_run_history(spark, data_dir)
    assert_same_rows(history_df, select_columns(expected, *history_df.columns))


def test_evaluations_on_empty_input_are_recorded_once_with_zero_counts(
    spark, store, awkward_dir
):
    for _ in range(2):
        record_evaluations(
            ModelStore(spark, awkward_dir), create_readings_df(spark, []), store
        )
    assert [run[7:10] for run in store.run_history().collect()] == [(0, 0, None)] * 3


def test_overlay_store_does_not_modify_base_store(spark, awkward_dir, tmp_path):
    overlay_store = ModelStore(spark, str(tmp_path), base=awkward_dir)
    overlay_store.record_run(
        replace(overlay_store.load_model(), model_id="new", threshold=0.9)
    )
    overlay_store.promote_model("new")

    assert (
        overlay_store.load_model().threshold,
        overlay_store.previous_model_id(),
    ) == (0.9, "c")
    assert ModelStore(spark, awkward_dir).active_model_id() == "c"


@pytest.mark.parametrize(
    ("share", "cells"), [(0.00125, evaluation.HISTOGRAM_CELLS), (0.3, 4)]
)
def test_approx_score_threshold_is_within_tolerance(
    spark, data_dir, monkeypatch, share, cells
):
    monkeypatch.setattr(evaluation, "HISTOGRAM_CELLS", cells)
    models = naive.SavedModels(data_dir)
    feature_matrix = naive.to_feature_matrix(
        naive.filter_finite_rows(load(data_dir, "scored_readings"))
    )
    scores = models.scores(models.active, feature_matrix)

    (estimate,) = scoring.approx_score_threshold(spark, data_dir, share).collect()

    assert (estimate["model_id"], estimate["readings"]) == (models.active, len(scores))
    assert estimate["flagged"] == (scores > estimate["threshold"] + 1e-12).sum()
    assert estimate["flagged"] <= 1.01 * share * len(scores) + 1
    assert (scores >= estimate["threshold"] - 1e-12).sum() >= 0.99 * share * len(
        scores
    ) - 1


def test_recall_of_injected_anomalies(spark, data_dir):
    models = naive.SavedModels(data_dir)
    scored_rows = models.judge(
        naive.filter_finite_rows(load(data_dir, "training_snapshot"))
    )
    inliers = naive.to_feature_matrix(
        row for row in scored_rows if not row["is_outlier"]
    )
    expected = []
    for feature, direction in zip((*FEATURES, "all"), (*np.eye(3), np.ones(3))):
        for shift in (-4, 2, 4):
            shifted = inliers + shift * direction * models.scaler(
                models.active, "scale"
            )
            is_outlier = (
                models.scores(models.active, shifted)
                > models.runs[models.active]["threshold"]
            )
            counts = {"planted": len(inliers), "detected": int(is_outlier.sum())}
            expected.append(
                dict(counts, feature=feature, shift=shift, recall=is_outlier.mean())
            )
    assert_same_rows(scoring.planted_anomaly_recall(spark, data_dir), expected)
