"""Jobs that train and save models."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.models.forest import ForestSettings
from floorwatch.models.pca import project_pca
from floorwatch.models.scoring import ModelSet
from floorwatch.models.store import ModelNotFoundError, ModelStore
from floorwatch.models.training import TrainingRun, train_model, train_per_group
from floorwatch.operators.balance import spread
from floorwatch.operators.outliers import outlier_summary
from floorwatch.operators.readings import label_predictions, get_key_columns
from floorwatch.schemas import FEATURES
from floorwatch.sources.folders import Folder
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.scratch import materialize
from floorwatch.sources.snapshots import read_snapshot

PCA_COMPONENTS = 3
STATION_SETTINGS = ForestSettings(n_estimators=100)


def record_training(
    store: ModelStore,
    run: TrainingRun,
    run_name: str,
    metrics: Mapping[str, float] | None = None,
) -> int:
    """Save a run's parameters, metrics and PCA-projected training rows; return its outlier count.

    This does not promote the model.
    """
    model = run.model
    features = run.model.scaler.features
    summary = outlier_summary(run.scored).first()
    params = asdict(model.settings) | {
        "pca_components": min(PCA_COMPONENTS, len(features))
    }
    counts = {key: float(summary[key]) for key in ("normal_count", "outlier_count")}
    metadata = {
        "run_name": run_name,
        "started_at": run.started_at,
        "signature": f"{run.scored.select(*features).schema.simpleString()} -> is_outlier:boolean",
        "input_example": model.scaler.means,
        "params": {
            key: "auto" if value is None else str(value)
            for key, value in params.items()
        },
        "metrics": counts | dict(metrics or {}),
        "summary": summary["summary"],
    }
    projected = project_pca(label_predictions(run.scored), run.pca, PCA_COMPONENTS)
    store.record_run(model, metadata, projected)
    return summary["outlier_count"]


def train_initial_model(
    spark: SparkSession,
    snapshot_path: str,
    store: ModelStore,
    settings: ForestSettings = ForestSettings(),
    snapshot_format: str = "csv",
) -> TrainingRun:
    """Train a model on the snapshot and record the run under a new model ID."""
    readings = spread(read_snapshot(spark, snapshot_path, snapshot_format))
    if snapshot_format == "csv":
        # Materialize because training makes several passes and CSV parsing dominates each one.
        readings = materialize(readings.drop("is_outlier", "model_id"), "snapshot")
    run = train_model(readings, settings)
    record_training(store, run, "initial training")
    return run


def record_evaluations(
    source: ModelStore, readings: DataFrame, target: ModelStore
) -> None:
    """Copy runs from `source` to `target`, with normal and outlier counts on the valid readings.

    Runs already in `target` are left unchanged. The readings are scanned once per group of models.
    """
    valid_df = spread(readings.select(*FEATURES)).filter(has_finite_features())
    counts = []
    for model_ids, models in source.load_models().groups:
        scored = models.score(
            valid_df.withColumn("model_id", F.explode(F.lit(model_ids)))
        )
        agg_exprs = F.count_if(~F.col("is_outlier")), F.count_if("is_outlier")
        totals = (
            scored.groupBy("model_id")
            .agg(*agg_exprs)
            .toDF("model_id", "normal", "outliers")
        )
        counts += totals.toArrow().to_pylist()
    counts_df = create_local_dataframe(
        source.spark, counts, "model_id string, normal double, outliers double"
    )
    new_metrics = F.expr(
        "map('normal_count', zeroifnull(normal), 'outlier_count', zeroifnull(outliers))"
    )
    metrics = F.map_zip_with(
        new_metrics,
        F.coalesce("metrics", new_metrics),
        lambda _, a, b: F.coalesce(a, b),
    )
    runs = source.table("model_runs").join(counts_df, "model_id", "left")
    artifacts = (source.table(name) for name in ("model_scalers", "model_nodes"))
    target.record_runs(
        runs.withColumn("metrics", metrics).drop("normal", "outliers"), *artifacts
    )


def train_station_models(
    readings: DataFrame, location: str, settings: ForestSettings = STATION_SETTINGS
) -> DataFrame:
    """Train a model per station, save them all as a new version, and return the scored rows."""
    version_dir = Folder(readings.sparkSession, location).next_version()

    def save_table(df: DataFrame, name: str) -> DataFrame:
        (version_dir / name).publish_new(df.write.format("parquet"))
        return (version_dir / name).read(df.schema.toDDL())

    key_cols = get_key_columns(readings)
    return train_per_group(
        readings, "station_id", settings, row_id=key_cols, save=save_table
    )[1]


def load_station_models(spark: SparkSession, location: str) -> ModelSet:
    """Load the latest complete model set saved by `train_station_models`.

    The `facts` table is written last, so its presence marks a set as complete.
    """
    folder = Folder(spark, location)
    for version in reversed(folder.numbers("version")):
        facts, nodes = (
            folder / f"version={version}/{name}" for name in ("facts", "nodes")
        )
        if facts.exists():
            return ModelSet(
                "station_id", *(spark.read.parquet(t.location) for t in (facts, nodes))
            )
    raise ModelNotFoundError(f"there are no station models at {location}")
