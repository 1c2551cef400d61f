"""Skew handling for hot keys: rows whose id and text are duplicated too often for one task.

Hash partitioning cannot separate identical rows. Instead, they are collapsed to a count before any
shuffle and expanded again across many tasks wherever the individual rows are needed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.corpus import ROW_KEY_COLUMNS
from floorwatch.operators.balance import broadcast_if_small
from floorwatch.sources.scratch import materialize

ROW_BYTES = 64


class SkewSplit(NamedTuple):
    """The non-skewed rows, one row per hot key with its `count` (or None), and the total bytes."""

    ordinary: DataFrame
    floods: DataFrame | None
    size: int


def has_duplicate_ids(texts: DataFrame) -> bool:
    """Check for duplicate `doc_key` values, a precondition for hot keys. Reads only the ids."""
    return not texts.groupBy("doc_key").count().filter("count > 1").isEmpty()


def split_hot_keys(texts: DataFrame, max_key_bytes: int) -> SkewSplit:
    """Split off the keyed texts whose duplicates total more than `max_key_bytes`."""
    key_stats = texts.groupBy(*ROW_KEY_COLUMNS).agg(
        F.count("*").alias("rows"), F.sum(F.length("text") + ROW_BYTES).alias("bytes")
    )
    is_hot = (F.col("rows") > 1) & (F.col("bytes") > max_key_bytes)
    total_bytes, has_skew = key_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.bool_or(is_hot)
    ).first()
    if not has_skew:
        return SkewSplit(texts, None, total_bytes)
    hot_keys = broadcast_if_small(
        materialize(key_stats.filter(is_hot).select(*ROW_KEY_COLUMNS), "flooding")
    )
    hot_rows = (
        texts.join(hot_keys, ROW_KEY_COLUMNS, "left_semi")
        .groupBy(*texts.columns)
        .count()
    )
    return SkewSplit(
        texts.join(hot_keys, ROW_KEY_COLUMNS, "left_anti"),
        materialize(hot_rows, "floods"),
        total_bytes,
    )


def expand_duplicates(hot_rows: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each row `count` times, numbered by `repeat`, in chunks spread over partitions."""
    chunk_size = F.ceil(F.sqrt("count"))
    chunk_starts = F.sequence(F.lit(0), F.col("count") - 1, chunk_size)
    repeat_indices = F.sequence(
        "start", F.least(F.col("start") + chunk_size, "count") - 1
    )
    return (
        hot_rows.withColumn("start", F.explode(chunk_starts))
        .repartition(num_partitions, *ROW_KEY_COLUMNS, "start")
        .withColumn("repeat", F.explode(repeat_indices))
        .drop("count", "start")
    )
