"""Spark job shared by both kinds of passage deduplication.

1. Split each text into runs of windows that share a minimiser, and count the minimisers.
2. Pack and bucket the runs whose minimiser recurs, since only those can contain duplicates.
3. Sort each bucket to identify exact duplicate windows.
4. Join the duplicates back to their texts and remove them.

Hashes are used only to co-locate windows. Texts are shuffled once, and steps 2 and 4 reuse that
shuffle. Windows with a skewed minimiser are distributed by their own hashes, and duplicates are
resolved map-side, so no passage overloads a bucket however many texts share it. A heavily
duplicated row is collapsed to two rows for detection, and expanded across tasks only for removal.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.corpus import ROW_KEY_COLUMNS, select_keyed_texts
from floorwatch.llm.floods import has_duplicate_ids, expand_duplicates, split_hot_keys
from floorwatch.llm.kernels import minimisers
from floorwatch.llm.kernels.minimisers import WindowRule
from floorwatch.sources.scratch import materialize

RUNS = "doc_key long, variant long, first int, count int"
MINIMISER_RUNS = f"{RUNS}, minimiser long, periodic boolean"
SEGMENTS = f"{RUNS}, bucket long, packed binary, echoes array<int>"
CUT_TEXTS = "doc_id long, n_units long, n_removed long, n_spans long, kept binary"
RUNS_PER_BUCKET = 8192
FLOOD_BYTES, TASK_BYTES = 2 << 20, 128 << 20


def remove_repeated_windows(
    docs: DataFrame, rule: WindowRule, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return each row's `text` units not covered by a repeated window, with removal counts."""
    texts, hot_rows = select_keyed_texts(docs), None
    if has_duplicate_ids(texts):
        texts, hot_rows, size_bytes = split_hot_keys(texts, FLOOD_BYTES)
    if hot_rows is None:
        annotated = texts.join(
            _find_repeated_runs(texts, rule, runs_per_bucket), ROW_KEY_COLUMNS, "left"
        )
    else:
        capped_rows = hot_rows.union(hot_rows.filter("count > 1")).drop("count")
        repeats = materialize(
            _find_repeated_runs(texts.unionByName(capped_rows), rule, runs_per_bucket),
            "repeats",
        )
        num_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism, size_bytes // TASK_BYTES
        )
        expanded = expand_duplicates(
            hot_rows.join(repeats, ROW_KEY_COLUMNS, "left"), num_tasks
        )
        annotated = texts.join(repeats, ROW_KEY_COLUMNS, "left").unionByName(
            expanded.drop("repeat")
        )
    return annotated.mapInArrow(partial(minimisers.remove_runs, rule), CUT_TEXTS)


def _find_repeated_runs(
    texts: DataFrame, rule: WindowRule, runs_per_bucket: int
) -> DataFrame:
    """Return the row key and `runs` of repeated windows for each text that has any."""
    runs = texts.mapInArrow(partial(minimisers.minimiser_runs, rule), MINIMISER_RUNS)
    run_counts = (
        runs.groupBy("minimiser")
        .agg(F.sum(1 + F.col("periodic").cast("int")).alias("runs"))
        .filter(F.col("runs") > 1)
    )
    is_skewed = (F.col("runs") > runs_per_bucket).alias("crowded")
    # Materialize so that both join inputs are simple enough for Spark to split a skewed minimiser.
    recurring = materialize(run_counts.select("minimiser", is_skewed), "minimisers")
    candidates = _collect_runs_by_text(
        runs.join(recurring, "minimiser"), "minimiser", "crowded"
    )
    repeats = (
        texts.join(candidates, ROW_KEY_COLUMNS)
        # Map-side deduplication depends on row order, so sort to make retries deterministic.
        .sortWithinPartitions(*ROW_KEY_COLUMNS)
        .mapInArrow(partial(minimisers.pack_segments, rule), SEGMENTS)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_key")
        .mapInArrow(partial(minimisers.repeated_runs, rule), RUNS)
    )
    return _collect_runs_by_text(repeats)


def _collect_runs_by_text(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each text's distinct runs into a sorted array, bounded in size by the text length."""
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "count", *extra_cols)))
    return runs.groupBy(*ROW_KEY_COLUMNS).agg(sorted_runs.alias("runs"))
