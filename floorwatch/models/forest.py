"""Distributed isolation forest training for tables of any size.

A tree needs only a few hundred random rows. Trees are trained in batches, and each batch samples
from its own pool: the rows whose seeded hash is below a threshold just high enough to fill it. One
scan fills all pools, each task's input is bounded by the settings rather than the table size, and
the trees do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwatch.functions.values import has_finite_features
from floorwatch.kernels.trees import draw_samples, grow_trees
from floorwatch.models.pca import PrincipalAxes, fit_pca
from floorwatch.schemas import NODES_SCHEMA, READING_KEY
from floorwatch.sources.scratch import materialize

TREES_PER_BATCH = 100
# A forest must fit in the memory of each scoring task.
MAX_FOREST_NODES = 10_000_000
# The HLL sketch has about 0.4% error, and pool oversampling tolerates 5% duplicate rows.
SKETCH_BITS, LEAST_DISTINCT_SHARE = 16, 0.98
AUTO_THRESHOLD = 0.5
DEFAULT_SEED = 42


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. `contamination` is the fraction to flag; None flags scores above 0.5."""

    n_estimators: int = 1000
    contamination: float | None = 0.00125
    random_state: int = DEFAULT_SEED
    max_samples: int = 256

    def __post_init__(self):
        if self.n_estimators < 1 or self.max_samples < 1:
            raise ValueError("a forest needs at least one tree and one row per tree")
        if self.n_estimators * (2 * self.max_samples - 1) > MAX_FOREST_NODES:
            raise ValueError(f"a forest may have at most {MAX_FOREST_NODES} nodes")
        if self.contamination is not None and not 0 <= self.contamination <= 1:
            raise ValueError(f"contamination is a share, got {self.contamination}")


# Used for retraining when there is no previous model to inherit settings from.
FALLBACK_SETTINGS = ForestSettings(n_estimators=100, contamination=None)


def fit_isolation_forest(
    readings: DataFrame,
    settings: ForestSettings = ForestSettings(),
    pca: PrincipalAxes | None = None,
    id_cols: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Fit a forest on the standardised valid rows and return its nodes. Reuses `pca` if given.

    If many rows share the same `id_cols` and features, e.g. after mass resends, each row is first
    assigned a unique ID. Sampling stays uniform, but the trees then depend on row order.
    """
    pca = pca or fit_pca(readings)
    scaler = pca.scaler
    population = F.lit(pca.training_rows)
    key_cols = list(dict.fromkeys([*id_cols, *scaler.features]))
    valid_df = readings.filter(has_finite_features(scaler.features)).select(*key_cols)
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*key_cols), SKETCH_BITS)
    )
    if (
        valid_df.agg(distinct_count).first()[0]
        < LEAST_DISTINCT_SHARE * pca.training_rows
    ):
        valid_df = materialize(
            valid_df.withColumn("_copy", F.monotonically_increasing_id()), "copies"
        )
    return fit_forests(
        valid_df, scaler.columns(), population, settings, valid_df.columns
    )


def fit_forests(
    df: DataFrame,
    features: Sequence[Column],
    population: Column,
    settings: ForestSettings,
    id_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit one forest per `by` group and return the nodes.

    `population` is the group's row count, and `id_cols` must uniquely identify its rows.
    """
    num_trees = settings.n_estimators
    sample_size = settings.max_samples
    seed = settings.random_state
    feature_names = [f"_x{i}" for i in range(len(features))]

    def fit_tree_batch(group_key: tuple, pool: pa.Table) -> pa.Table:
        *forest_key, batch_id = group_key
        first_tree = batch_id.as_py() * TREES_PER_BATCH
        rng = np.random.default_rng([seed % 2**32, first_tree])
        pool = pool.sort_by([(name, "ascending") for name in ("_draw", *feature_names)])
        samples = draw_samples(
            np.column_stack([pool[name].to_numpy() for name in feature_names]),
            pool["_population"][0].as_py(),
            min(TREES_PER_BATCH, num_trees - first_tree),
            min(sample_size, len(pool)),
            rng,
        )
        nodes = grow_trees(samples, first_tree, rng)
        for name, value in zip(by, forest_key):
            nodes = nodes.append_column(name, pa.repeat(value, len(nodes)))
        return nodes

    # Oversample by eight standard deviations, so a pool is underfilled only if many hashes collide.
    required_rows = min(num_trees, TREES_PER_BATCH) * sample_size
    pool_size = required_rows + 8 * math.sqrt(required_rows) + 64
    batch_ids = list(range(math.ceil(num_trees / TREES_PER_BATCH)))
    uniform_draw = F.shiftrightunsigned(F.xxhash64("_row", "_grove"), 11) / 2.0**53
    pools = (
        df.withColumn("_row", F.xxhash64(*id_cols, F.lit(seed)))
        .withColumn("_grove", F.explode(F.lit(batch_ids)))
        .withColumns(
            {"_draw": uniform_draw, "_population": population}
            | dict(zip(feature_names, features))
        )
        .filter(F.col("_draw") * F.col("_population") < pool_size)
        .select(*by, "_grove", "_draw", "_population", *feature_names)
    )
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(NODES_SCHEMA)]
    )
    return pools.groupBy(*by, "_grove").applyInArrow(fit_tree_batch, schema)
