"""Cross-document passage deduplication using super-k-mer partitioning.

As in k-mer counters (Li et al. 2013; Deorowicz et al. 2015), consecutive windows that share a
minimiser are shuffled to its bucket as one packed string, then sorted to get exact window counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.kernels.arrays import parent_indices, find_key_runs
from floorwatch.llm.kernels.hashing import (
    Words,
    ngram_hashes,
    split_words,
    window_strings,
)
from floorwatch.llm.kernels.minimisers import WindowRule
from floorwatch.llm.windows import RUNS_PER_BUCKET, remove_repeated_windows


class WordWindowRule(WindowRule):
    """Marks a word window as a duplicate if it also occurs in a document with a smaller id."""

    def units(self, texts: pa.BinaryArray) -> Words:
        return split_words(texts)

    def hashes(self, units: Words, size: int) -> np.ndarray:
        return ngram_hashes(units.hashes(), size)

    def repeats(self, classes: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
        min_doc_keys = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_keys, classes, doc_keys)
        return doc_keys > min_doc_keys[classes]

    def classes(
        self, units: Words, starts: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        windows = window_strings(units.codes(), self.window)[starts]
        order = np.argsort(windows, stable=True)
        classes = np.empty_like(starts)
        classes[order] = parent_indices(find_key_runs(windows[order])[1])
        return classes


def remove_seen_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser: int = 12,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns `doc_id`, `n_words`, `n_removed`, `n_spans` and the space-joined `kept` words per row.
    Words are split on ASCII whitespace and compared verbatim. A word is removed if it is part of
    `window` consecutive words that also occur in the input text of a smaller `doc_id`, so the first
    occurrence is kept. `minimiser` and `runs_per_bucket` only affect performance.

    Null texts have no words, and null ids sort last. Rows that share an id are all returned and
    are not deduplicated against each other. Other columns are ignored.
    """
    deduped = remove_repeated_windows(
        docs, WordWindowRule(window, minimiser), runs_per_bucket
    )
    return deduped.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed(
        "n_units", "n_words"
    )
