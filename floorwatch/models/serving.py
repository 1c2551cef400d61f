"""Serve, audit and explain predictions using models from a `ModelStore`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import utc_date
from floorwatch.functions.values import has_finite_features
from floorwatch.models.scaler import standardized_columns
from floorwatch.models.store import ModelStore
from floorwatch.operators.balance import broadcast_if_small
from floorwatch.operators.readings import filter_outliers
from floorwatch.operators.requests import get_route_requests, validate_bodies
from floorwatch.schemas import FEATURES, READING_KEY


def predict_requests(requests: DataFrame, store: ModelStore) -> DataFrame:
    """Score each prediction request with the model active at request time, or return its error."""
    schedule = store.schedule()
    validated = validate_bodies(get_route_requests(requests, "predict", "body")).drop(
        "body"
    )
    scored = store.load_models(schedule.model_ids).score(
        schedule.assign(validated, "received_at")
    )
    return scored.select(
        "request_id",
        "error",
        *FEATURES,
        F.col("is_outlier").alias("is_anomaly"),
        F.when(F.col("error").isNull(), F.col("model_id")).alias("model_version"),
    )


def stale_model_audit(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Count current, stale, unknown and untagged predictions per UTC day and active model."""
    scored = readings.filter("is_outlier IS NOT NULL")
    counts = (
        store.schedule()
        .assign(scored, "record_time", "expected_model_id")
        .groupBy(
            utc_date("record_time").alias("record_date"),
            "expected_model_id",
            "model_id",
        )
        .agg(F.count("*").alias("readings"), F.count_if("is_outlier").alias("outliers"))
    )
    saved_models = store.table("model_runs").select(
        "model_id", F.lit(True).alias("saved")
    )
    status = (
        F.when(F.col("model_id").isNull(), "untagged")
        .when(F.col("saved").isNull(), "unknown")
        .when(F.col("model_id") == F.col("expected_model_id"), "current")
        .otherwise("stale")
    )
    return (
        counts.join(saved_models, "model_id", "left")
        .groupBy("record_date", "expected_model_id", status.alias("status"))
        .agg(F.sum("readings").alias("readings"), F.sum("outliers").alias("outliers"))
    )


def verdict_reproducibility(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Count how many of its stored predictions each saved model reproduces when reloaded.

    A mismatch means the saved model differs from the one that ran, or the rows have since changed.
    """
    predictions = readings.filter(
        has_finite_features() & F.col("is_outlier").isNotNull()
    )
    predictions = predictions.selectExpr(
        *READING_KEY, "model_id", *FEATURES, "is_outlier AS stored"
    )
    stored = F.col("stored")
    recomputed = F.col("is_outlier")
    return (
        store.load_models()
        .score(predictions)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(stored == recomputed).alias("reproduced"),
            F.count_if(stored & ~recomputed).alias("only_stored"),
            F.count_if(~stored & recomputed).alias("only_reloaded"),
        )
    )


def explain_anomalies(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Return each outlier's feature with the largest absolute z-score under its model's scaler."""
    z_scores = standardized_columns(FEATURES, F.col("means"), F.col("scales"))
    max_abs_z = F.greatest(*map(F.abs, z_scores))
    candidates = (
        F.when(
            F.abs(z) == max_abs_z,
            F.struct(
                F.lit(name).alias("top_feature"),
                F.col(name).alias("top_value"),
                z.alias("top_z"),
            ),
        )
        for name, z in zip(FEATURES, z_scores)
    )
    return (
        filter_outliers(readings)
        .join(broadcast_if_small(store.scaler_arrays()), "model_id", "left")
        .withColumn("top", F.coalesce(*candidates))
        .select(*READING_KEY, "top.*")
    )
