"""Exact near-duplicate clustering by Jaccard similarity of word shingles.

Candidates are generated by adaptive prefix filtering. With all shingles ordered by corpus
frequency, two sets with sufficient overlap must share `m` of their first `size - overlap + m`
shingles. `m` is chosen per text from the estimated cost of its candidates (Wang, Li and Feng 2012),
and only pairs with that many prefix matches are verified.

A large cluster of near duplicates would still produce a quadratic number of pairs, so the join runs
in two passes. The first pairs each text only with the star center of each of its prefix shingles.
The second covers all remaining pairs that are not yet in the same cluster. No edge that could
change a cluster is missed.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.components import (
    connected_components,
    assign_node_ids,
    with_roots,
    with_component_min,
)
from floorwatch.llm.corpus import (
    ROW_KEY_COLUMNS,
    MAX_DOC_ID,
    select_keyed_texts,
    filter_by_row_keys,
)
from floorwatch.llm.floods import expand_duplicates, split_hot_keys
from floorwatch.llm.kernels import shingles
from floorwatch.llm.kernels.shingles import SimilarityConfig
from floorwatch.sources.scratch import materialize

COUNTS = "block int, bucket int, tails binary, counts binary"
PROFILES = (
    "doc_id long, doc_key long, variant long, size long, shared long, matches int, "
    "prefix array<long>, digest binary, text binary"
)
BLOCK_BYTES = 8 << 20
SMALLEST_BLOCK_BYTES = 1 << 16
HOLDERS_PER_CELL = 500


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5, max_matches: int = 8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum ID in its cluster).

    Each text is represented by its set of word n-grams of length `words`, after lowercasing A-Z and
    splitting on ASCII whitespace; a shorter text is a single shingle. Two texts are connected if
    their Jaccard similarity is at least `threshold`, and clusters are the connected components.
    `max_matches` affects only performance.

    A null or blank text has no shingles and matches nothing. IDs are only labels: a repeated row
    counts as a duplicate, texts sharing an ID are compared independently, and a cluster with only
    null IDs has a null `component_id`. Other columns are ignored.
    """
    singletons, members = _assign_clusters(
        docs, _build_similarity_config(threshold, words, max_matches)
    )
    min_doc_id = F.nullif(F.col("first.doc_key"), F.lit(MAX_DOC_ID))
    clusters = singletons.select("doc_id", "size", F.col("doc_id").alias("own")).union(
        members.select("doc_id", "size", min_doc_id)
    )
    return clusters.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5, max_matches: int = 8
) -> DataFrame:
    """Keep one unmodified row with the minimum ID per cluster (see `cluster_near_duplicates`)."""
    _, members = _assign_clusters(
        docs, _build_similarity_config(threshold, words, max_matches)
    )
    is_canonical = (F.struct(*ROW_KEY_COLUMNS) == F.col("first")).alias("stays")
    members = materialize(members.select(*ROW_KEY_COLUMNS, is_canonical), "members")
    canonical_docs = filter_by_row_keys(docs, members.filter("stays")).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_row_keys(docs, members, present=False).union(canonical_docs)


def _build_similarity_config(
    threshold: float, words: int, max_matches: int
) -> SimilarityConfig:
    if not 0 < threshold <= 1 or min(words, max_matches) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and words and matches at least 1"
        )
    return SimilarityConfig(
        Fraction(threshold).limit_denominator(10**6), words, max_matches
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with too few shared shingles to match, and the remaining, clustered rows.

    Each clustered row carries the key of its cluster's canonical row in `first`.
    """
    profiles = materialize(
        _build_shingle_profiles(select_keyed_texts(docs), similarity), "profiles"
    )
    matchable = profiles.filter(F.col("digest").isNotNull())
    profile_aggs = [
        F.first(name).alias(name)
        for name in ("size", "shared", "matches", "prefix", "text")
    ]
    shingle_sets = assign_node_ids(
        matchable.groupBy("digest").agg(
            F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"), *profile_aggs
        )
    )

    star_pairs = _star_candidate_pairs(
        _build_prefix_index(shingle_sets.withColumn("root", F.col("node")), similarity)
    )
    clustered = with_roots(
        shingle_sets,
        connected_components(
            _verify_candidate_pairs(star_pairs, shingle_sets, similarity)
        ),
    )
    remaining_pairs = _cross_cluster_pairs(_build_prefix_index(clustered, similarity))
    clustered = with_roots(
        clustered,
        connected_components(
            _verify_candidate_pairs(remaining_pairs, shingle_sets, similarity)
        ),
        "root",
    )

    # Materialize first, or the aggregation on root would stop Spark from splitting skewed
    # partitions in the join on root.
    clusters = materialize(clustered.select("digest", "root", "first"), "classes")
    canonical_keys = with_component_min(clusters, "first")
    return profiles.filter(F.col("digest").isNull()), matchable.join(
        canonical_keys, "digest"
    )


def _build_shingle_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count shingle frequencies and compute each text's prefix.

    Counts are pre-aggregated, so each shingle is shuffled to its bucket only once per block.
    """
    partitioned, num_blocks = _partition_into_blocks(texts)
    blocks = partitioned.groupBy("block")
    shared_counts = (
        blocks.applyInArrow(
            lambda block: shingles.count_block_shingles(similarity, num_blocks, block),
            COUNTS,
        )
        .groupBy("bucket")
        .applyInArrow(shingles.count_bucket, COUNTS)
    )
    return blocks.cogroup(shared_counts.groupBy("block")).applyInArrow(
        lambda block, counts: shingles.profile_block(
            similarity, num_blocks, block, counts
        ),
        PROFILES,
    )


def _partition_into_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a `block` ID that is stable across retries, and the number of blocks.

    Rows are hash-partitioned by row key. Duplicates of a hot key that would skew a block are
    salted with a sequence number to spread them across blocks.
    """
    regular_rows, hot_rows, total_bytes = split_hot_keys(texts, BLOCK_BYTES // 4)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = 1 + max(
        total_bytes // BLOCK_BYTES, min(total_bytes // SMALLEST_BLOCK_BYTES, 2 * cores)
    )

    def with_block_id(df: DataFrame, *salt_cols: str) -> DataFrame:
        block = F.pmod(F.hash(*ROW_KEY_COLUMNS, *salt_cols), F.lit(num_blocks))
        return df.select(*texts.columns, block.alias("block"))

    if hot_rows is None:
        return with_block_id(regular_rows), num_blocks
    return (
        with_block_id(regular_rows).union(
            with_block_id(expand_duplicates(hot_rows, num_blocks), "repeat")
        ),
        num_blocks,
    )


def _build_prefix_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index of the shingles that could be a set's first match with a similar set.

    Each row is a posting for one set and shingle. For positional filtering (Xiao et al. 2008),
    `rest` counts the set's shingles from that position onward, and `reach` is the size of the
    largest set for which that much overlap would meet the threshold.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    suffix_length = F.col("shared") - F.col("place")
    size = F.col("size")
    max_candidate_size = (
        F.floor(suffix_length * (numerator + denominator) / numerator) - size
    )
    return (
        shingle_sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        .filter(suffix_length * denominator >= size * numerator)
        .select(
            "shingle",
            "node",
            "root",
            "size",
            suffix_length.alias("rest"),
            max_candidate_size.alias("reach"),
        )
    )


def _star_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set in a shingle's posting list with that shingle's star center.

    The center is the set in which the shingle has the earliest relative position.
    """
    suffix_fraction = F.col("rest") / F.col("size")
    center_aggs = [
        F.max_by(name, suffix_fraction).alias(name)
        for name in ("node", "size", "reach")
    ]
    centers = postings.groupBy("shingle").agg(
        *center_aggs, F.count("*").alias("holders")
    )
    centers = materialize(
        centers.filter(F.col("holders") > 1).drop("holders"), "centres"
    )
    return _pairs(postings, centers.withColumn("root", F.col("node")), ["shingle"])


def _cross_cluster_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but belong to different clusters.

    Members of a shingle's largest cluster appear on only one side of the join, so they are never
    paired with each other. Long posting lists are salted into cells that are joined separately.
    """
    cross_cluster_shingles = (
        postings.groupBy("shingle", "root")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("classes"),
            F.max_by("root", "holders").alias("main"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("holders") / HOLDERS_PER_CELL).alias("cells"),
        )
        .filter(F.col("classes") > 1)
    )
    candidates = postings.join(
        materialize(cross_cluster_shingles, "disputed"), "shingle"
    ).filter("reach >= smallest")
    candidates = materialize(candidates.drop("rest", "classes", "smallest"), "holders")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    replicated = candidates.filter("root != main").withColumn("cell", all_salts)
    salted = candidates.withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")))
    dedup_condition = F.expr("b.root = b.main OR a.root < b.root")
    return _pairs(replicated, salted, ["shingle", "cell"], dedup_condition)


def _pairs(
    left: DataFrame, right: DataFrame, keys: list[str], *conditions: Column
) -> DataFrame:
    """Join postings on `keys` into distinct cross-cluster pairs that pass the positional filter."""
    is_candidate = F.expr(
        "a.root != b.root AND a.size <= b.reach AND b.size <= a.reach"
    )
    key_conditions = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in keys]
    return (
        left.alias("a")
        .join(right.alias("b"), [*key_conditions, is_candidate, *conditions])
        .selectExpr(
            "a.node AS node_a",
            "b.node AS node_b",
            "a.root AS root_a",
            "b.root AS root_b",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster roots of pairs that pass the prefix filter and the Jaccard threshold."""

    def with_set_columns(df: DataFrame, *columns: str) -> DataFrame:
        lookup = shingle_sets.select("node", F.struct(*columns))
        return df.join(lookup.toDF("node_a", "a"), "node_a").join(
            lookup.toDF("node_b", "b"), "node_b"
        )

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return shingles.meets_jaccard_threshold(similarity, left_texts, right_texts)

    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_overlap = F.ceil(
        (F.col("a.size") + F.col("b.size")) * numerator / (numerator + denominator)
    )
    min_matches = F.least("a.matches", "b.matches")
    prefixes = (
        F.slice(
            f"{side}.prefix",
            1,
            (F.col(f"{side}.shared") - min_overlap + min_matches).cast("int"),
        )
        for side in "ab"
    )
    candidates = with_set_columns(pairs, "size", "shared", "matches", "prefix").filter(
        F.size(F.array_intersect(*prefixes)) >= min_matches
    )
    verified = with_set_columns(candidates.drop("a", "b"), "text").filter(
        is_similar("a.text", "b.text")
    )
    return verified.select("root_a", "root_b")
