"""Anomaly scoring with a single model, or with a model selected per row by key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from floorwatch.functions.values import has_finite_features
from floorwatch.kernels.trees import EULER_GAMMA, LeafIndex, group_indices_by_key
from floorwatch.models.forest import MAX_FOREST_NODES, ForestSettings
from floorwatch.models.scaler import Scaler, standardized_columns
from floorwatch.operators.balance import Shards
from floorwatch.schemas import FEATURES, NODE_COLUMNS

# Model sets up to this total node count are broadcast; above it, rows are shuffled by model key.
MAX_BROADCAST_NODES = 1_000_000


class Forest:
    """The nodes of one forest, broadcast once and reused."""

    def __init__(self, spark: SparkSession, nodes: pa.Table):
        self.spark = spark
        self.nodes = nodes
        self.trees = pc.count_distinct(nodes["tree_no"]).as_py()

    @classmethod
    def collect(cls, nodes: DataFrame) -> "Forest":
        """Collect a stored node table to the driver after checking the size limit."""
        if nodes.count() > MAX_FOREST_NODES:
            raise ValueError(f"a forest may have at most {MAX_FOREST_NODES} nodes")
        return cls(nodes.sparkSession, nodes.select(*NODE_COLUMNS).toArrow())

    def part(self, start: float, stop: float) -> "Forest":
        """Return the sub-forest with `start <= tree_no < stop`."""
        tree_no = pc.field("tree_no")
        return Forest(
            self.spark, self.nodes.filter((tree_no >= start) & (tree_no < stop))
        )

    def mean_path_length(self, scaled_features: Sequence[Column]) -> Column:
        """Return the isolation path length of a standardised row, averaged over the trees."""
        return self._measure(F.lit(0), *scaled_features)

    @cached_property
    def _measure(self) -> Callable[..., Column]:
        return _make_path_length_udf(self.spark, {0: self.nodes})


@dataclass(frozen=True)
class AnomalyModel:
    """A scaler, a forest, and the score threshold above which a reading is an outlier."""

    model_id: str
    scaler: Scaler
    forest: Forest
    sample_size: int
    threshold: float
    settings: ForestSettings

    def score(self) -> Column:
        """Return the anomaly score in (0, 1], or null if any feature is not finite."""
        path_length = self.forest.mean_path_length(self.scaler.columns())
        score = isolation_score(path_length, F.lit(self.sample_size))
        return F.when(has_finite_features(self.scaler.features), score)


def isolation_score(mean_path_length: Column, sample_size: Column) -> Column:
    """Return 2 ^ -(path length / expected length for `sample_size`), or 0.5 for one-row trees."""
    n_minus_one = sample_size - 1
    expected_length = (
        2 * (F.log(n_minus_one) + EULER_GAMMA) - 2 * n_minus_one / sample_size
    )
    ratio = F.when(n_minus_one > 1, mean_path_length / expected_length).when(
        n_minus_one == 1, mean_path_length
    )
    return F.pow(2.0, -ratio.otherwise(1.0))


def tag_model_version(readings: DataFrame, model_id: str) -> DataFrame:
    """Set `model_id` to record which model processed the rows."""
    return readings.withColumn("model_id", F.lit(model_id))


def anomaly_scores(readings: DataFrame, model: AnomalyModel) -> DataFrame:
    """Set `model_id`, `anomaly_score` and `is_outlier` on a table or stream, without a shuffle."""
    scored = tag_model_version(readings, model.model_id).withColumn(
        "anomaly_score", model.score()
    )
    return scored.withColumn("is_outlier", F.col("anomaly_score") > model.threshold)


def rescore_history(readings: DataFrame, model: AnomalyModel) -> DataFrame:
    """Overwrite `is_outlier` and `model_id`; both are null for rows that cannot be scored."""
    rescored = anomaly_scores(readings, model).drop("anomaly_score")
    return rescored.withColumn(
        "model_id", F.when(has_finite_features(model.scaler.features), model.model_id)
    )


@dataclass(frozen=True)
class ModelSet:
    """A collection of models, stored as two tables that share the join column `key`.

    `facts` has one row per model with `means`, `scales`, `sample_size` and `threshold`.

    If the set is too large to broadcast, input rows are shuffled by model key. If rows can be
    filtered cheaply by a list of model keys, pass that filter as `rows_of`; the models are then
    broadcast in groups, which avoids the shuffle.
    """

    key: str
    facts: DataFrame
    nodes: DataFrame
    features: Sequence[str] = FEATURES
    rows_of: Callable[[list], Column] | None = None

    @cached_property
    def groups(self) -> list[tuple[list, "ModelSet"]]:
        """(keys, models) pairs in key order, grouped so that their nodes fit in one broadcast."""
        key_groups, remaining_capacity = [], 0
        for key, node_count in sorted(self.nodes.groupBy(self.key).count().collect()):
            if node_count > remaining_capacity:
                key_groups.append([])
                remaining_capacity = MAX_BROADCAST_NODES
            key_groups[-1].append(key)
            remaining_capacity -= node_count
        return [(keys, self.only(keys)) for keys in key_groups]

    def score(self, df: DataFrame) -> DataFrame:
        """Set `anomaly_score` and `is_outlier` using each row's model, dropping unmatched rows."""
        if self.rows_of and self.groups:
            parts = (
                group.score(df.where(self.rows_of(keys))) for keys, group in self.groups
            )
            return reduce(DataFrame.unionByName, parts)
        unscored = df.drop("anomaly_score", "is_outlier")
        facts = self.facts.select(
            self.key, "means", "scales", "sample_size", "threshold"
        )
        scaled_features = standardized_columns(
            self.features, F.col("means"), F.col("scales")
        )
        if self._broadcast_measure:
            path_length = self._broadcast_measure(self.key, *scaled_features)
            with_paths = unscored.join(F.broadcast(facts), self.key).withColumn(
                "_path", path_length
            )
        else:
            with_paths = self._measure_by_shard(unscored, facts, scaled_features)
        score = isolation_score(F.col("_path"), F.col("sample_size"))
        return with_paths.withColumn(
            "anomaly_score", F.when(has_finite_features(self.features), score)
        ).select(
            *unscored.columns,
            "anomaly_score",
            F.expr("anomaly_score > threshold").alias("is_outlier"),
        )

    def only(self, keys: list) -> "ModelSet":
        """Return the subset of models with the given keys."""
        facts, nodes = (
            df.where(F.col(self.key).isin(keys)) for df in (self.facts, self.nodes)
        )
        return replace(self, facts=facts, nodes=nodes, rows_of=None)

    def keyed_by(self, name: str) -> "ModelSet":
        """Return the same models with the join key renamed to `name`."""
        facts, nodes = (
            df.withColumnRenamed(self.key, name) for df in (self.facts, self.nodes)
        )
        return replace(self, key=name, facts=facts, nodes=nodes, rows_of=None)

    @cached_property
    def _broadcast_measure(self) -> Callable[..., Column] | None:
        if self.nodes.count() > MAX_BROADCAST_NODES:
            return None
        nodes = self.nodes.select(self.key, *NODE_COLUMNS).toArrow()
        keys, nodes = nodes[self.key].combine_chunks(), nodes.drop_columns(self.key)
        forests = {
            key: nodes.take(indices) for key, indices in group_indices_by_key(keys)
        }
        return _make_path_length_udf(self.nodes.sparkSession, forests)

    def _measure_by_shard(
        self, df: DataFrame, facts: DataFrame, scaled_features: Sequence[Column]
    ) -> DataFrame:
        """Compute path lengths by cogrouping each shard with a replica of its model's nodes."""
        feature_names = [f"_x{i}" for i in range(len(scaled_features))]
        shards = Shards(df, self.key)
        features_df = shards.join(df, facts).withColumns(
            dict(zip(feature_names, scaled_features))
        )
        features_df = features_df.drop("means", "scales")
        schema = StructType([*features_df.schema, StructField("_path", DoubleType())])
        arrow_schema = to_arrow_schema(schema)

        def add_path_lengths(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(shard):
                return arrow_schema.empty_table()
            columns = [shard[name].to_numpy() for name in feature_names]
            lengths = LeafIndex(nodes, len(columns)).mean_path_length(columns)
            return shard.append_column("_path", pa.array(lengths)).cast(arrow_schema)

        forests = shards.replicate(self.nodes).groupBy(*shards.columns)
        return (
            features_df.groupBy(*shards.columns)
            .cogroup(forests)
            .applyInArrow(add_path_lengths, schema)
        )


def _make_path_length_udf(
    spark: SparkSession, forests: Mapping
) -> Callable[..., Column]:
    """Build a mean path length UDF over (forest key, *features). Tasks index forests lazily."""
    broadcast_forests = spark.sparkContext.broadcast(forests)
    index_cache = {}

    @F.arrow_udf("double")
    def mean_path_length(keys: pa.Array, *features: pa.Array) -> pa.Array:
        columns = [column.to_numpy(zero_copy_only=False) for column in features]
        lengths = np.empty(len(keys))
        for key, indices in group_indices_by_key(keys):
            if key not in index_cache:
                index_cache[key] = LeafIndex(broadcast_forests.value[key], len(columns))
            lengths[indices] = index_cache[key].mean_path_length(
                [column[indices] for column in columns]
            )
        return pa.array(lengths)

    return mean_path_length
