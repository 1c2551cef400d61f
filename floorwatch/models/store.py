"""Model registry and promotion history, stored as four Parquet tables in one directory."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from floorwatch.models.forest import DEFAULT_SEED, ForestSettings
from floorwatch.models.scaler import Scaler
from floorwatch.models.schedule import ServiceSchedule
from floorwatch.models.scoring import AnomalyModel, Forest, ModelSet, tag_model_version
from floorwatch.schemas import (
    FEATURES,
    MODEL_PROMOTIONS_SCHEMA,
    MODEL_RUNS_SCHEMA,
    MODEL_SCALERS_SCHEMA,
)
from floorwatch.sources.dataset import TABLE_SCHEMAS, table_path
from floorwatch.sources.folders import READ_ERRORS, Folder
from floorwatch.sources.local import create_local_dataframe

# A schedule embeds the full history in the query plan. Nothing else depends on the history's size.
MAX_SCHEDULED_PROMOTIONS = 100_000


class ModelNotFoundError(LookupError):
    """Raised when a model is missing from the store or only partially saved."""


class ModelStore:
    """Append-only store for training runs, scalers, tree nodes and promotions.

    The run record is written last, which makes saving a model atomic.
    If `base` is given, that store is included as a read-only layer, which is useful for running
    experiments alongside production.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location
        self._layers = [location, base] if base else [location]

    def table(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist.

        `name` is 'model_runs', 'model_scalers', 'model_nodes' or 'model_promotions'.
        """
        return self._layered(name, Folder.read)

    def record_runs(
        self, runs: DataFrame, scalers: DataFrame, nodes: DataFrame
    ) -> None:
        """Write runs, scalers and nodes partitioned by `model_id`, skipping existing partitions."""
        tables = {"model_nodes": nodes, "model_scalers": scalers, "model_runs": runs}
        for name, df in tables.items():
            self._folder(name).publish_partitions(df, "model_id")

    def record_run(
        self,
        model: AnomalyModel,
        run_metadata: Mapping[str, object] | None = None,
        training_rows: DataFrame | None = None,
    ) -> None:
        """Save a model, optionally with extra run record columns and its training data."""
        if training_rows is not None:
            folder = self._training_folder(self.location, model.model_id)
            folder.publish(training_rows.write.format("parquet"))
        scaler, now = model.scaler, datetime.now(UTC)
        run = {
            "model_id": model.model_id,
            "started_at": now,
            "ended_at": now,
            "sample_size": model.sample_size,
            "threshold": model.threshold,
            "features": scaler.features,
            **asdict(model.settings),
            **(run_metadata or {}),
        }
        scaler_rows = [
            {
                "model_id": model.model_id,
                "feature": feature,
                "mean": mean,
                "scale": scale,
            }
            for feature, mean, scale in zip(
                scaler.features, scaler.means, scaler.scales
            )
        ]
        self.record_runs(
            create_local_dataframe(self.spark, [run], MODEL_RUNS_SCHEMA),
            create_local_dataframe(
                self.spark, scaler_rows, MODEL_SCALERS_SCHEMA
            ).coalesce(1),
            tag_model_version(
                self.spark.createDataFrame(model.forest.nodes), model.model_id
            ),
        )

    def promote_model(self, model_id: str, promoted_at: datetime | None = None) -> None:
        """Make a saved model the active one. Promote an earlier model to roll back."""
        self.run(model_id)
        folder = self._folder("model_promotions")
        latest_ids = [row["promotion_id"] for row in self._newest_promotions(1)]
        next_id = max(latest_ids + folder.numbers("promotion_id"), default=0) + 1
        promotion = {
            "model_id": model_id,
            "promoted_at": promoted_at or datetime.now(UTC),
        }
        df = create_local_dataframe(
            self.spark, [promotion], MODEL_PROMOTIONS_SCHEMA
        ).drop("promotion_id")
        (folder / f"promotion_id={next_id}").publish_new(df.write.format("parquet"))

    def record_promotions(self, promotions: DataFrame) -> None:
        """Write promotions partitioned by `promotion_id`, skipping existing partitions."""
        orphan = promotions.join(
            self.table("model_runs"), "model_id", "left_anti"
        ).first()
        if orphan:
            raise self._missing(f"model {orphan['model_id']!r}")
        self._folder("model_promotions").publish_partitions(promotions, "promotion_id")

    def first_model_id(self) -> str:
        """Return the ID of the model with the earliest training start time."""
        first_run = self.table("model_runs").orderBy("started_at", "model_id").first()
        if not first_run:
            raise self._missing("model")
        return first_run["model_id"]

    def active_model_id(self, default: str | None = None) -> str:
        """Return the ID of the most recently promoted model.

        Falls back to `default`, then to the first model, if there is no readable promotion.
        Corrupt promotions are skipped with a warning. Any other read error is raised.
        """
        latest = self._newest_promotions(1)
        return latest[0]["model_id"] if latest else default or self.first_model_id()

    def previous_model_id(self) -> str:
        """Return the previously promoted model's ID, or the active model's if there is none."""
        latest = self._newest_promotions(2)
        return latest[-1]["model_id"] if latest else self.first_model_id()

    def schedule(self) -> ServiceSchedule:
        """Build the timeline of active models, using the first model until the first promotion."""
        latest = self._newest_promotions(MAX_SCHEDULED_PROMOTIONS + 1)
        if len(latest) > MAX_SCHEDULED_PROMOTIONS:
            raise ValueError(
                f"a schedule may hold at most {MAX_SCHEDULED_PROMOTIONS} promotions"
            )
        promotions = [(row["model_id"], row["micros"]) for row in reversed(latest)]
        return ServiceSchedule.from_promotions(self.first_model_id(), promotions)

    def run(self, model_id: str) -> Row:
        """Return the model's run record."""
        run = self._rows_of("model_runs", [model_id]).first()
        if not run:
            raise self._missing(f"model {model_id!r}")
        return run

    def load_scaler(
        self, model_id: str, features: Collection[str] = FEATURES
    ) -> Scaler:
        """Load only the model's scaler."""
        df = self._rows_of("model_scalers", [model_id]).filter(
            F.col("feature").isin(*features)
        )
        stats = {row["feature"]: (row["mean"], row["scale"]) for row in df.collect()}
        if len(stats) < len(features):
            raise self._missing(f"scaler for model {model_id!r}")
        return Scaler(tuple(features), *zip(*(stats[feature] for feature in features)))

    def load_model(
        self, model_id: str | None = None, default: str | None = None
    ) -> AnomalyModel:
        """Load a model by ID, defaulting to the active model."""
        model_id = model_id or self.active_model_id(default)
        run = self.run(model_id)
        scaler = self.load_scaler(model_id, run["features"] or FEATURES)
        forest = Forest.collect(self._rows_of("model_nodes", [model_id]))
        if not forest.trees:
            raise self._missing(f"trees for model {model_id!r}")
        settings = ForestSettings(
            run["n_estimators"],
            run["contamination"],
            DEFAULT_SEED if run["random_state"] is None else run["random_state"],
            run["max_samples"] or ForestSettings.max_samples,
        )
        return AnomalyModel(
            model_id, scaler, forest, run["sample_size"], run["threshold"], settings
        )

    def load_models(self, model_ids: Collection[str] | None = None) -> ModelSet:
        """Load the given models, or all, to score rows by `model_id` on the standard features."""
        model_params = self._rows_of("model_runs", model_ids).join(
            self.scaler_arrays(), "model_id"
        )
        return ModelSet(
            "model_id", model_params, self._rows_of("model_nodes", model_ids)
        )

    def training_rows(self, model_id: str) -> DataFrame | None:
        """Return the model's training data (its natural drift baseline), or None if not saved."""
        for layer in self._layers:
            folder = self._training_folder(layer, model_id)
            if folder.exists():
                return self.spark.read.parquet(folder.location)
        return None

    def scaler_arrays(self) -> DataFrame:
        """Return one row per model, with `means` and `scales` arrays in feature order."""

        def build_feature_array(name: str):
            values = (
                F.max(F.when(F.col("feature") == feature, F.col(name)))
                for feature in FEATURES
            )
            return F.array(*values).alias(f"{name}s")

        scalers = self.table("model_scalers").groupBy("model_id")
        return scalers.agg(build_feature_array("mean"), build_feature_array("scale"))

    def inventory(self) -> DataFrame:
        """List each saved model's size, threshold, scaler, promotion count and active flag."""
        promotions = self._layered("model_promotions", Folder.read_intact)
        forest_sizes = (
            self.table("model_nodes")
            .groupBy("model_id")
            .agg(
                F.count_distinct("tree_no").alias("trees"),
                F.count("*").alias("nodes"),
                F.count_if(F.expr("feature_index IS NULL OR split IS NULL")).alias(
                    "leaves"
                ),
            )
        )
        return (
            self.table("model_runs")
            .join(forest_sizes, "model_id")
            .join(self.scaler_arrays(), "model_id")
            .join(promotions.groupBy("model_id").count(), "model_id", "left")
            .select(
                *forest_sizes.columns,
                "threshold",
                "means",
                "scales",
                F.zeroifnull("count").alias("promotions"),
                (F.col("model_id") == self.active_model_id()).alias("is_active"),
            )
        )

    def run_history(self) -> DataFrame:
        """List all saved runs with their parameters and metrics, which are null if not recorded."""
        normal_count, outlier_count = (
            F.col("metrics")[name].cast("bigint")
            for name in ("normal_count", "outlier_count")
        )
        return self.table("model_runs").select(
            *("model_id", "run_name", "started_at", "ended_at"),
            *("n_estimators", "contamination", "random_state"),
            normal_count.alias("normal_datapoints"),
            outlier_count.alias("outlier_datapoints"),
            F.try_divide(100 * outlier_count, normal_count + outlier_count).alias(
                "outlier_percent"
            ),
            *("params", "metrics"),
        )

    def _newest_promotions(self, limit: int) -> list[Row]:
        """Return up to `limit` readable promotions, newest first, with timestamps in `micros`."""

        def fetch_latest(reader: Callable[[Folder, str], DataFrame]) -> list[Row]:
            promotions = self._layered("model_promotions", reader)
            with_micros = promotions.withColumn("micros", F.unix_micros("promoted_at"))
            return (
                with_micros.drop("promoted_at")
                .orderBy(F.desc("promotion_id"))
                .take(limit)
            )

        try:
            return fetch_latest(Folder.read)
        except READ_ERRORS:
            return fetch_latest(Folder.read_intact)

    def _layered(
        self, name: str, reader: Callable[[Folder, str], DataFrame]
    ) -> DataFrame:
        folders = (
            Folder(self.spark, table_path(layer, name)) for layer in self._layers
        )
        return reduce(
            DataFrame.unionByName,
            (reader(folder, TABLE_SCHEMAS[name]) for folder in folders),
        )

    def _rows_of(self, name: str, model_ids: Collection[str] | None) -> DataFrame:
        df = self.table(name)
        return (
            df if model_ids is None else df.filter(F.col("model_id").isin(*model_ids))
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, table_path(self.location, name))

    def _training_folder(self, layer: str, model_id: str) -> Folder:
        return Folder(self.spark, f"{layer}/training_rows/{model_id}")

    def _missing(self, artifact: str) -> ModelNotFoundError:
        return ModelNotFoundError(
            f"the model store at {self.location} holds no {artifact}"
        )
