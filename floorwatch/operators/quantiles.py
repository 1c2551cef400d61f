"""Exact quantiles of anomaly scores, without a global sort or collect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096
ROWS_PER_CELL = 50_000


def score_quantiles(
    scored_df: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the linearly interpolated `quantile` of `anomaly_score` per group and `probability`.

    Spark's exact percentile holds every distinct value in one task. Scores lie in (0, 1], so this
    builds a fixed-width histogram instead, finds the buckets containing the two ranks around each
    quantile, and refines only those. `scored_df` is scanned once per refinement level and should
    be a materialized table.
    """
    scores = scored_df.filter("anomaly_score IS NOT NULL")
    resolutions = [CELLS]
    row_count = scored_df.count()
    while row_count / resolutions[-1] > ROWS_PER_CELL:
        resolutions.append(resolutions[-1] * CELLS)
    bucket_exprs = [
        F.floor(F.col("anomaly_score") * resolution) for resolution in resolutions
    ]

    if by:
        # The number of groups is unbounded, so the joins may shuffle. Pre-aggregate equal scores.
        scores = scores.groupBy(*by, "anomaly_score").agg(F.count("*").alias("weight"))
    else:
        scores = scores.select("anomaly_score", F.lit(1).alias("weight"))

    target_cols = [*by, "probability", "side", "fraction", "rank"]
    buckets = _select_rank_buckets(
        _with_target_ranks(
            _count_by_bucket(scores, by, bucket_exprs[0]), probabilities, by
        ),
        by,
    )
    for coarse_bucket, fine_bucket in zip(
        bucket_exprs, [*bucket_exprs[1:], F.col("anomaly_score")]
    ):
        # Without groups there are only two buckets per probability, so broadcast them.
        candidates = scores.withColumn("cell", coarse_bucket).join(
            buckets if by else F.broadcast(buckets), [*by, "cell"]
        )
        buckets = _select_rank_buckets(
            _count_by_bucket(candidates, target_cols, fine_bucket), by
        )
    lower, upper = F.min("cell"), F.max("cell")
    quantile = lower + (upper - lower) * F.first("fraction")
    return buckets.groupBy(*by, "probability").agg(quantile.alias("quantile"))


def _count_by_bucket(
    scores: DataFrame, columns: Sequence[str], bucket: Column
) -> DataFrame:
    return scores.groupBy(*columns, bucket.alias("cell")).agg(
        F.sum("weight").alias("weight")
    )


def _with_target_ranks(
    counts: DataFrame, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Pair each bucket with the 0-based lower and upper ranks of each quantile."""
    position = F.col("probability") * (F.col("total") - 1)
    adjacent_ranks = F.posexplode(F.array(F.floor(position), F.ceil(position)))
    return (
        counts.withColumn("total", F.sum("weight").over(Window.partitionBy(*by)))
        .withColumn(
            "probability", F.explode(F.lit(sorted(set(map(float, probabilities)))))
        )
        .select(
            "*", (position % 1).alias("fraction"), adjacent_ranks.alias("side", "rank")
        )
        .drop("total")
    )


def _select_rank_buckets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bucket containing each rank and make the rank relative to that bucket."""
    window = Window.partitionBy(*by, "probability", "side").orderBy("cell")
    offset = F.sum("weight").over(window) - F.col("weight")
    relative_ranks = counts.withColumn("rank", F.col("rank") - offset)
    return relative_ranks.filter("rank >= 0 AND rank < weight").drop("weight")
