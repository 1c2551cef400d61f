"""Near-duplicate detection for embeddings using learned binary codes.

A rotation learned by iterative quantisation maps each vector to a code with balanced bits. The code
is split into keys for several hash tables (Norouzi, Punjani and Fleet 2012), so two codes whose
Hamming distance is less than the number of tables always share a bucket. The original vectors are
then compared within each bucket.

Pairs are never shuffled: each task emits only a vector's edge count and one vector it is connected
to. Identical vectors are deduplicated first. Vectors within half the threshold angle of a common
vector form a clique, so in oversized buckets their edges are counted without pairwise comparison.
The rest of a large bucket is compared in tiles of bounded size.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from floorwatch.llm.components import (
    connected_components,
    assign_node_ids,
    with_roots,
    with_component_min,
)
from floorwatch.llm.kernels import quantisation
from floorwatch.llm.kernels.quantisation import Quantizer
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.scratch import materialize

VECTOR = ["label", "embedding"]
BUCKET = ["label", "length", "table", "key"]
LINKS = "node long, root long, links long"
VECTORS_PER_BUCKET, VECTORS_PER_PART = 64, 512
SHORTEST_KEY, LONGEST_KEY = 8, 30
ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.98,
    sample_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (its cluster's smallest id) and `kept`.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`
    is at least `threshold`. There are no false positives. The quantizer is fitted on at most
    `sample_rows` vectors to achieve roughly `recall` for pairs exactly at the threshold, and higher
    recall for more similar pairs.

    A row has no links if its label is null or its vector is null, zero, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Ids do not affect matching: a
    repeated row counts as a duplicate, and a row with a null id is kept only if its cluster has no
    non-null id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    df = vectors.select("vec_id", *VECTOR)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    nodes = assign_node_ids(
        df.filter(is_valid)
        .groupBy(*VECTOR)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
    ).withColumn("length", F.size("embedding"))

    if quantizer := _fit_quantizer(nodes, threshold, recall, sample_rows, seed):
        edges = _find_edges(nodes, quantizer, threshold)
    else:
        edges = create_local_dataframe(vectors.sparkSession, [], LINKS)
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = with_roots(nodes, connected_components(edges.select("node", "root")))
    clusters = with_component_min(
        clustered.join(degrees, "node", "left"), "component_id"
    )

    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    valid_rows = (
        df.filter(is_valid)
        .join(clusters, VECTOR)
        .select("vec_id", n_links, "component_id")
    )
    invalid_rows = df.filter(~is_valid.eqNullSafe(True)).selectExpr(
        "vec_id", "0L", "vec_id AS own"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _fit_quantizer(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> Quantizer | None:
    """Fit a quantizer with keys sized for the largest label, or return None for empty input."""
    group_sizes = nodes.groupBy("label", "length").count()
    if not (largest := group_sizes.orderBy(F.desc("count"), "length").first()):
        return None
    key_bits = math.ceil(math.log2(largest["count"] / VECTORS_PER_BUCKET))
    population = nodes.filter(F.col("length") == largest.length).select("embedding")
    sample_key = F.pmod(F.xxhash64("embedding", F.lit(seed)), F.lit(1 << 40))
    candidates = population.filter(
        sample_key < (1 << 40) * (2 * sample_rows + 64) / population.count()
    )
    sample = (
        candidates.orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    key_bits = min(max(key_bits, SHORTEST_KEY), LONGEST_KEY)
    unit_vectors = quantisation.to_unit_vectors(sample)
    return quantisation.fit_quantizer(unit_vectors, threshold, recall, key_bits, seed)


def _find_edges(nodes: DataFrame, quantizer: Quantizer, threshold: float) -> DataFrame:
    """Return `node`-to-`root` edges whose `links` sum to each node's links to other nodes."""

    @F.arrow_udf("array<int>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return quantisation.compute_bucket_keys(quantizer, embeddings)

    encoded = nodes.drop("component_id").withColumn("keys", compute_keys("embedding"))
    members = materialize(_find_clique_members(encoded, threshold), "cliques")
    sizes = materialize(
        members.groupBy("clique").agg(F.sum("copies").alias("size")), "sizes"
    )
    clique_edges = members.join(sizes, "clique").selectExpr(
        "node", "clique", "size - copies"
    )

    encoded = encoded.join(members.drop("copies"), "node", "left")
    tiles = _group_into_tiles(
        _explode_bucket_keys(encoded.withColumn("clique", F.coalesce("clique", "node")))
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: quantisation.find_tile_edges(threshold, tile), LINKS
    )
    return materialize(tile_edges.union(clique_edges), "links")


def _explode_bucket_keys(encoded: DataFrame) -> DataFrame:
    return encoded.select("*", F.posexplode_outer("keys").alias("table", "key"))


def _find_clique_members(encoded: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes within half the threshold angle of an oversized bucket's leader.

    The leader is the bucket's smallest node, and its id is returned as `clique`.
    """

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return quantisation.cosine_similarities(left, right)

    oversized_buckets = (
        _explode_bucket_keys(encoded)
        .groupBy(*BUCKET)
        .agg(F.count("*").alias("size"), F.min("node").alias("clique"))
        .filter(F.col("size") > VECTORS_PER_PART)
    )
    leaders = materialize(oversized_buckets, "crowded").join(
        encoded.selectExpr("node AS clique", "embedding AS leader"), "clique"
    )
    clique_threshold = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    return (
        _explode_bucket_keys(encoded)
        .join(materialize(leaders, "leaders"), BUCKET)
        .filter(cosine_similarity("embedding", "leader") >= clique_threshold)
        .groupBy("node", "copies")
        .agg(F.min("clique").alias("clique"))
    )


def _group_into_tiles(entries: DataFrame) -> GroupedData:
    """Partition each bucket and group by partition pair, skipping pairs in its largest clique."""
    other_parts = F.ceil((F.sum("count") - F.max("count")) / VECTORS_PER_PART)
    buckets = (
        entries.groupBy(*BUCKET, "clique")
        .count()
        .groupBy(*BUCKET)
        .agg(
            F.max_by("clique", "count").alias("main"),
            F.ceil(F.max("count") / VECTORS_PER_PART).alias("main_parts"),
            other_parts.alias("other_parts"),
        )
        .filter(F.col("other_parts") > 0)
    )
    # Partitions of the largest clique get negative ids.
    in_main = F.col("clique") == F.col("main")
    node_hash = F.xxhash64("node")
    part = F.when(in_main, -1 - F.pmod(node_hash, "main_parts")).otherwise(
        F.pmod(node_hash, "other_parts")
    )
    first_partner = F.when(in_main, 0).otherwise(-F.col("main_parts"))
    return (
        entries.join(materialize(buckets, "buckets"), BUCKET)
        .withColumn("part", part)
        .withColumn(
            "partner", F.explode(F.sequence(first_partner, F.col("other_parts") - 1))
        )
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .groupBy(*BUCKET, "low", "high")
    )
