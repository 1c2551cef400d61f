"""Model training: scale features, fit the forest, score the training data and set the threshold."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.models.forest import (
    AUTO_THRESHOLD,
    ForestSettings,
    fit_isolation_forest,
    fit_forests,
)
from floorwatch.models.pca import PrincipalAxes, fit_pca
from floorwatch.models.scaler import scaler_aggregates, standardized_columns
from floorwatch.models.scoring import AnomalyModel, Forest, ModelSet
from floorwatch.operators.balance import SHARD, Shards
from floorwatch.operators.quantiles import score_quantiles
from floorwatch.operators.readings import select_features
from floorwatch.schemas import FEATURES, READING_KEY
from floorwatch.sources.scratch import materialize


class TooFewReadingsError(ValueError):
    """Raised when there are not enough valid readings to train a model."""


@dataclass(frozen=True)
class TrainingRun:
    """A trained model and its training data with `anomaly_score`, `threshold` and `is_outlier`."""

    model: AnomalyModel
    scored: DataFrame
    pca: PrincipalAxes
    started_at: datetime


def train_model(
    readings: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
    row_id: Sequence[str] = READING_KEY,
    model_id: str | None = None,
    min_rows: int = 1,
) -> TrainingRun:
    """Train a model on readings with finite features, ignoring existing outlier labels.

    `row_id` lists the columns that uniquely identify a reading.
    """
    started_at = datetime.now(UTC)
    key_columns = [name for name in readings.columns if name in (*row_id, *READING_KEY)]
    valid_df = select_features(readings, features, key_columns).filter(
        has_finite_features(features)
    )
    pca = fit_pca(valid_df, features)
    if pca.training_rows < min_rows:
        raise TooFewReadingsError(
            f"cannot train on {pca.training_rows} usable readings"
        )

    nodes = fit_isolation_forest(valid_df, settings, pca, row_id)
    # Safe to collect to the driver because the settings bound the node count.
    forest = Forest(nodes.sparkSession, nodes.toArrow())
    sample_size = min(settings.max_samples, pca.training_rows)
    model = AnomalyModel(
        model_id or uuid4().hex,
        pca.scaler,
        forest,
        sample_size,
        AUTO_THRESHOLD,
        settings,
    )
    scored_df = materialize(
        valid_df.withColumn("anomaly_score", model.score()), "training-scores"
    )
    if settings.contamination is not None:
        threshold_row = score_quantiles(scored_df, [1 - settings.contamination]).first()
        model = replace(model, threshold=threshold_row["quantile"])
    labeled_df = _flag_outliers(
        scored_df.withColumn("threshold", F.lit(model.threshold))
    )
    return TrainingRun(model, labeled_df, pca, started_at)


def train_per_group(
    readings: DataFrame,
    key: str,
    settings: ForestSettings,
    features: Sequence[str] = FEATURES,
    row_id: Sequence[str] = READING_KEY,
    save: Callable[[DataFrame, str], DataFrame] = materialize,
    rows_of: Callable[[list], Column] | None = None,
) -> tuple[ModelSet, DataFrame]:
    """Train models in parallel, one per non-null `key` with at least two valid readings.

    Returns the models and the training data with outlier flags. Models stay in DataFrames, so
    their number is unbounded, and large groups are sharded across tasks for scoring. `save`
    persists the 'nodes' table and then the 'facts' table, returning the persisted DataFrame each
    time. See `ModelSet` for `rows_of`.
    """
    key_columns = list(dict.fromkeys([key, *row_id]))
    valid_df = select_features(readings, features, key_columns).filter(
        has_finite_features(features)
    )
    scalers = materialize(
        valid_df.groupBy(key)
        .agg(*scaler_aggregates(features))
        .filter("training_rows >= 2")
        .withColumn(
            "sample_size", F.least("training_rows", F.lit(settings.max_samples))
        ),
        "group-scalers",
    )
    shards = Shards(valid_df, key)
    scaled_features = standardized_columns(features, F.col("means"), F.col("scales"))
    training_df = shards.join(valid_df, scalers)
    group_size = F.col("training_rows")
    nodes = fit_forests(
        training_df,
        scaled_features,
        group_size,
        settings,
        [*row_id, *features],
        by=[key],
    )
    model_params = scalers.withColumn("threshold", F.lit(AUTO_THRESHOLD))
    models = ModelSet(key, model_params, save(nodes, "nodes"), features, rows_of)
    scored_df = materialize(
        models.score(valid_df).select(*key_columns, "anomaly_score"), "group-scores"
    )

    if settings.contamination is not None:
        thresholds = score_quantiles(scored_df, [1 - settings.contamination], by=[key])
        model_params = scalers.join(
            thresholds.select(key, F.col("quantile").alias("threshold")), key
        )
    models = replace(models, facts=save(model_params, "facts"))
    return models, _flag_outliers(
        shards.join(scored_df, models.facts.select(key, "threshold")).drop(SHARD)
    )


def _flag_outliers(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "is_outlier", F.col("anomaly_score") > F.col("threshold")
    )
