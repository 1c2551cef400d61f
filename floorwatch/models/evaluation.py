"""Model evaluation: threshold calibration, sensitivity, and version and forest size comparisons."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.models.forest import AUTO_THRESHOLD
from floorwatch.models.scoring import AnomalyModel, isolation_score
from floorwatch.operators.quantiles import score_quantiles
from floorwatch.operators.summaries import aggregate_to_rows
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.scratch import materialize

HISTOGRAM_CELLS = 2**17


def calibrate_threshold(
    readings: DataFrame, model: AnomalyModel, contaminations: Sequence[float | None]
) -> DataFrame:
    """Return the exact threshold and flagged row count per contamination (None means 'auto')."""
    scores = materialize(_score_valid_readings(readings, model), "calibration-scores")
    probabilities = [1 - rate for rate in contaminations if rate is not None]
    quantiles = (
        dict(score_quantiles(scores, probabilities).collect()) if probabilities else {}
    )
    results = []
    for rate in contaminations:
        threshold = AUTO_THRESHOLD if rate is None else quantiles.get(1 - rate)
        results.append(
            {
                "contamination": F.lit("auto" if rate is None else str(rate)),
                "threshold": F.lit(threshold).cast("double"),
                "flagged": F.count_if(F.col("anomaly_score") > F.lit(threshold)),
                "training_rows": F.count("*"),
            }
        )
    return aggregate_to_rows(scores, results)


def approx_score_threshold(
    readings: DataFrame,
    model: AnomalyModel,
    contamination: float,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return one row with a threshold that matches `contamination` within a relative `tolerance`.

    Builds a fine-grained histogram in one pass without materializing the scores. The threshold is
    the upper edge of the bin where the target fraction is reached. Falls back to the exact
    quantile if that bin has too many rows to meet the tolerance.
    """
    upper_edge = F.ceil(F.col("anomaly_score") * HISTOGRAM_CELLS) / HISTOGRAM_CELLS
    # The unpartitioned windows process only one row per non-empty bin.
    descending_window = Window.orderBy(F.desc("threshold"))
    threshold_bin = (
        _score_valid_readings(readings, model)
        .groupBy(upper_edge.alias("threshold"))
        .count()
        .withColumn("flagged", F.sum("count").over(descending_window) - F.col("count"))
        .withColumn("readings", F.sum("count").over(Window.partitionBy()))
        .filter(F.col("flagged") <= contamination * F.col("readings"))
        .orderBy("threshold")
        .first()
    )
    result = threshold_bin.asDict() if threshold_bin else {"readings": 0, "flagged": 0}
    if result["flagged"] < (1 - tolerance) * contamination * result["readings"] - 1:
        result |= calibrate_threshold(readings, model, [contamination]).first().asDict()
    return create_local_dataframe(
        readings.sparkSession,
        [result | {"model_id": model.model_id}],
        "model_id string, readings bigint, threshold double, flagged bigint",
    )


def compare_model_versions(
    readings: DataFrame, current: AnomalyModel, previous: AnomalyModel
) -> DataFrame:
    """Compare two models per station by outlier overlap and mean absolute score difference."""
    scored = readings.filter(has_finite_features(current.scaler.features)).select(
        "station_id", current.score().alias("now"), previous.score().alias("before")
    )
    flagged_by_current = F.col("now") > current.threshold
    flagged_by_previous = F.col("before") > previous.threshold
    return scored.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.count_if(flagged_by_current & flagged_by_previous).alias("both_flag"),
        F.count_if(flagged_by_current & ~flagged_by_previous).alias("only_current"),
        F.count_if(~flagged_by_current & flagged_by_previous).alias("only_previous"),
        F.avg(F.abs(F.col("now") - F.col("before"))).alias("mean_score_gap"),
    )


def forest_size_convergence(
    readings: DataFrame, model: AnomalyModel, sizes: Sequence[int]
) -> DataFrame:
    """Compare scores and predictions from the first N trees with the full forest, for each size N.

    The forest is split at the given sizes and each part is evaluated once, so the total cost is
    no more than one full scoring pass.
    """
    scaled_features = model.scaler.columns()
    stops = [*sorted(set(sizes)), math.inf]
    path_sums, scores, num_trees = {}, {}, 0
    for start, stop in pairwise([-math.inf, *stops]):
        part = model.forest.part(start, stop)
        if part.trees:
            path_sums[f"part_{len(path_sums)}"] = (
                part.mean_path_length(scaled_features) * part.trees
            )
            num_trees += part.trees
        mean_path_length = F.try_divide(
            sum(map(F.col, path_sums), F.lit(0)), F.lit(num_trees)
        )
        scores[stop] = isolation_score(mean_path_length, F.lit(model.sample_size))

    full_score = scores.pop(math.inf)
    results = [
        {
            "trees": F.lit(size),
            "mean_score_gap": F.avg(F.abs(score - full_score)),
            "max_score_gap": F.max(F.abs(score - full_score)),
            "flagged": F.count_if(score > model.threshold),
            "changed_verdicts": F.count_if(
                (score > model.threshold) != (full_score > model.threshold)
            ),
        }
        for size, score in scores.items()
    ]
    valid_df = readings.filter(has_finite_features(model.scaler.features))
    return aggregate_to_rows(valid_df.withColumns(path_sums), results)


def planted_anomaly_recall(
    readings: DataFrame, model: AnomalyModel, shifts: Sequence[int]
) -> DataFrame:
    """Measure recall on synthetic anomalies injected into normal readings.

    Each scenario offsets one feature, or 'all' of them, by `shift` times the feature's scale.
    """
    scaler = model.scaler
    faults = [
        (feature, shift) for feature in (*scaler.features, "all") for shift in shifts
    ]
    shifted = {}
    for feature, scale in zip(scaler.features, scaler.scales):
        offsets = [
            shift * scale if target in (feature, "all") else 0.0
            for target, shift in faults
        ]
        shifted[feature] = F.col(feature) + F.lit(offsets)[F.col("fault")]
    injected = (
        readings.filter(model.score() <= model.threshold)
        .withColumn("fault", F.explode(F.lit(list(range(len(faults))))))
        .withColumns(shifted)
        .select("fault", (model.score() > model.threshold).alias("flagged"))
    )
    results = [
        {
            "feature": F.lit(feature),
            "shift": F.lit(shift),
            "planted": F.expr(f"count_if(fault = {fault_id})"),
            "detected": F.expr(f"count_if(fault = {fault_id} AND flagged)"),
        }
        for fault_id, (feature, shift) in enumerate(faults)
    ]
    return aggregate_to_rows(injected, results).withColumn(
        "recall", F.try_divide("detected", "planted")
    )


def _score_valid_readings(readings: DataFrame, model: AnomalyModel) -> DataFrame:
    valid_df = readings.filter(has_finite_features(model.scaler.features))
    return valid_df.select(model.score().alias("anomaly_score"))
