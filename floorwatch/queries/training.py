"""Queries that fit scalers, isolation forests and PCA, and persist models."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models import forest, pca, scaler
from floorwatch.models.store import ModelStore
from floorwatch.models.training import TooFewReadingsError, train_model
from floorwatch.operators.outliers import with_outlier_recency
from floorwatch.operators.readings import label_predictions
from floorwatch.plans import training
from floorwatch.queries.inputs import (
    USABLE_READING_SQL,
    read_training_snapshot,
    read_snapshot_and_new_readings,
    read_stored_readings,
)
from floorwatch.schemas import READING_KEY
from floorwatch.sources.dataset import read_table, table_path
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.scratch import create_scratch_folder

_SCORED = "station_id string, record_time timestamp, anomaly_score double"


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale used to standardise each feature of the training snapshot."""
    return scaler.fit_scaler(read_training_snapshot(spark, data_dir))


FIT_SCALER_SQL = f"""
SELECT feature, count(*) AS training_rows, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM (FROM training_snapshot WHERE {USABLE_READING_SQL})
    UNPIVOT (value FOR feature IN (humidity, noise_level, temperature))
GROUP BY feature
"""


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the standardised training snapshot and return its nodes."""
    return forest.fit_isolation_forest(read_training_snapshot(spark, data_dir))


def train_initial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and record a model on the snapshot, and return the scored, labelled rows."""
    schema = f"{_SCORED}, threshold double, label string"
    snapshot_path = table_path(data_dir, "training_snapshot")
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    try:
        run = training.train_initial_model(
            spark, snapshot_path, store, snapshot_format="parquet"
        )
    except TooFewReadingsError:
        return create_local_dataframe(spark, [], schema)
    return label_predictions(run.scored).select(
        *READING_KEY, "anomaly_score", "threshold", "label"
    )


def train_fallback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the new readings with the fallback settings and return its predictions."""
    _, new_readings = read_snapshot_and_new_readings(spark, data_dir)
    try:
        run = train_model(new_readings, forest.FALLBACK_SETTINGS, min_rows=2)
    except TooFewReadingsError:
        return create_local_dataframe(spark, [], f"{_SCORED}, is_outlier boolean")
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    training.record_training(store, run, "fallback training")
    return run.scored.select(*READING_KEY, "anomaly_score", "is_outlier")


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per station and score each reading with its station's model."""
    location = create_scratch_folder(spark, "station-models")
    return training.train_station_models(
        read_stored_readings(spark, data_dir), location
    )


def model_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history, with each run's parameters and its evaluation on the snapshot."""
    target_store = ModelStore(spark, create_scratch_folder(spark, "models"))
    training.record_evaluations(
        ModelStore(spark, data_dir),
        read_training_snapshot(spark, data_dir),
        target_store,
    )
    return target_store.run_history().drop("params", "metrics")


def record_and_promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved runs and promotions into a new model store and return its inventory."""
    runs, scalers, nodes, promotions = (
        read_table(spark, data_dir, name)
        for name in ("model_runs", "model_scalers", "model_nodes", "model_promotions")
    )
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    store.record_runs(runs, scalers, nodes)
    store.record_promotions(promotions)
    return store.inventory()


RECORD_AND_PROMOTE_MODELS_SQL = """
WITH forests AS (
    SELECT model_id, count(DISTINCT tree_no) AS trees, count(*) AS nodes,
           count(*) FILTER (feature_index IS NULL OR split IS NULL) AS leaves
    FROM model_nodes GROUP BY model_id
), scalers AS (
    SELECT model_id, list(mean ORDER BY feature) AS means, list(scale ORDER BY feature) AS scales
    FROM model_scalers GROUP BY model_id
)
SELECT forests.*, threshold, means, scales,
       (SELECT count(*) FROM model_promotions p WHERE p.model_id = forests.model_id) AS promotions,
       model_id = coalesce(
           (SELECT arg_max(model_id, promotion_id) FROM model_promotions),
           (SELECT first(model_id ORDER BY started_at, model_id) FROM model_runs)) AS is_active
FROM forests JOIN scalers USING (model_id) JOIN model_runs USING (model_id)
"""


def fit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the standardised readings and return the components and explained variance."""
    return pca.fit_pca(read_stored_readings(spark, data_dir)).to_frame(spark)


def explore_snapshot_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training snapshot onto its first two principal components."""
    snapshot = read_training_snapshot(spark, data_dir)
    projected_df = pca.project_pca(
        snapshot, pca.fit_pca(snapshot), components=2, prefix="pc"
    )
    return projected_df.select(*READING_KEY, "pc1", "pc2")


def project_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all readings onto three principal components and add each outlier's recency."""
    readings = read_stored_readings(spark, data_dir)
    projected_df = with_outlier_recency(
        pca.project_pca(readings, pca.fit_pca(readings))
    )
    return projected_df.select(
        *READING_KEY, "is_outlier", "pca1", "pca2", "pca3", "recency"
    )


def pca_density_grid(
    spark: SparkSession, data_dir: str, cell_size: float = 0.25
) -> DataFrame:
    """Count predictions per cell of a 2D PCA grid, for tables too large for a scatter plot."""
    readings = read_stored_readings(spark, data_dir)
    return pca.pca_density_grid(readings, pca.fit_pca(readings), cell_size)
