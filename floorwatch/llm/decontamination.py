"""Detect benchmark contamination in training texts, including edited or paraphrased items.

Skip-bigrams are used as seeds. Every passage with enough seed hits to possibly match an item is
scored against it with Smith-Waterman alignment, so seeding introduces no false negatives.

The corpus is scanned but never shuffled. The benchmark is broadcast in shards of controlled size,
one at a time, and the result does not depend on the number of shards.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwatch.llm.components import assign_node_ids
from floorwatch.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    filter_by_row_keys,
    text_bytes,
)
from floorwatch.llm.kernels.alignment import (
    MATCH,
    SeedIndex,
    find_alignments,
    hash_words,
)
from floorwatch.llm.kernels.arrays import (
    coverage_mask,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    find_true_runs,
)
from floorwatch.llm.kernels.hashing import ngram_hashes, window_starts
from floorwatch.sources.scratch import materialize

ALIGNMENT_SCHEMA = (
    "doc_key long, variant long, node long, score long, first_word long, end_word long, "
    "similarity double"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a passage matches a benchmark item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion.
    Similarity is the score divided by the item's maximum score. A passage matches if it reaches
    `min_similarity` and the score of `min_words` matching words (or of all words of a shorter
    item), or if it reaches the score of `sure_words` matching words, regardless of item length.

    Passages below `min_similarity` that match only boilerplate, such as an instruction, are
    excluded. Boilerplate is a span shorter than twice `sure_words`, made up of n-grams of length
    `seed_words` that occur in more than `max_items` items. If such spans cover at least
    `min_similarity` of an item, none of that item is treated as boilerplate.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    max_items: int = 8
    shard_words: int = 1_000_000

    def similar_score(self, num_words: int) -> float:
        """Return the score at which a passage is similar to a whole item of this length."""
        return MATCH * max(
            self.min_similarity * num_words, min(self.min_words, num_words)
        )

    def least_score(self, num_words: int) -> float:
        """Return the minimum score required to match an item of this length."""
        return min(self.similar_score(num_words), MATCH * self.sure_words)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, number of matched items and best match.

    The best match consists of `item_id`, `similarity` and the word range [`first_word`,
    `end_word`). Clean rows get similarity 0 and nulls. Case and punctuation are ignored.

    Null texts are clean. Null and duplicate ids are passed through, and each row is evaluated on
    its own text. Items with identical words are deduplicated to their smallest id, and items
    shorter than `seed_words` never match. Ties go to the smaller id. Other columns are ignored.
    """
    match = F.struct("item_id", "similarity", "first_word", "end_word")
    sort_key = F.struct(-F.col("similarity"), "item_id", "first_word", "end_word")
    best_matches = (
        _find_benchmark_matches(docs, benchmark, criteria)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.count_distinct("node").alias("n_items"),
            F.min_by(match, sort_key).alias("best"),
        )
    )
    return (
        select_keyed_texts(docs)
        # Materialize so that both join inputs are plain scans and Spark can split a hot key.
        .join(materialize(best_matches, "verdicts"), ROW_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "best.*",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    return filter_by_row_keys(
        docs, _find_benchmark_matches(docs, benchmark, criteria), present=False
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    valid_text = F.make_valid_utf8(text_bytes().cast("string"))
    texts = select_keyed_texts(docs).withColumn("text", valid_text)
    items = _deduplicate_items(
        benchmark.select("item_id", valid_text.alias("text")), criteria
    )
    common_ngrams = _find_common_ngrams(items, criteria)
    num_shards = (
        1 + (items.agg(F.sum(F.size("words"))).first()[0] or 0) // criteria.shard_words
    )
    matches = []
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("node"), F.lit(num_shards)) == shard
        matches.append(
            _BenchmarkShard(
                items.filter(in_shard), common_ngrams.filter(in_shard), criteria
            ).align(texts)
        )
    return reduce(DataFrame.union, matches).join(
        items.select("node", "item_id"), "node"
    )


def _deduplicate_items(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    ngram_size = criteria.seed_words

    def tokenize_batches(batches):
        for batch in split_batches(batches):
            words, offsets = hash_words(batch["text"])
            starts, ngram_offsets = window_starts(offsets, ngram_size)
            ngrams = to_list_array(
                ngram_hashes(words, ngram_size)[starts].view(np.int64), ngram_offsets
            )
            columns = [
                batch["item_id"],
                to_list_array(words.view(np.int64), offsets),
                ngrams,
            ]
            yield pa.record_batch(columns, ["item_id", "words", "grams"])

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.mapInArrow(
        tokenize_batches, f"item_id {id_type}, words array<long>, grams array<long>"
    )
    grouped = items.filter(F.size("grams") > 0).groupBy("words", "grams")
    return assign_node_ids(grouped.agg(F.min("item_id").alias("item_id")))


def _find_common_ngrams(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return the positions in each item of n-grams that occur in more than `max_items` items."""
    ngrams = items.select("node", F.posexplode("grams").alias("place", "gram"))
    item_counts = ngrams.groupBy("gram").agg(F.count_distinct("node").alias("items"))
    common_ngrams = item_counts.filter(F.col("items") > criteria.max_items)
    return ngrams.join(common_ngrams, "gram", "semi").select("node", "place")


def _boilerplate_mask(
    starts: np.ndarray, offsets: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Return a mask of the items' boilerplate words, given the starts of common n-grams."""
    run_starts, run_ends = find_true_runs(
        coverage_mask(starts, starts + criteria.seed_words, offsets[-1]), offsets
    )
    items = np.searchsorted(offsets, run_starts, "right") - 1
    sizes = run_ends - run_starts
    low_coverage = (
        np.bincount(items, sizes)[items]
        < criteria.min_similarity * np.diff(offsets)[items]
    )
    is_boilerplate = low_coverage & (sizes < 2 * criteria.sure_words)
    return coverage_mask(
        run_starts[is_boilerplate], run_ends[is_boilerplate], offsets[-1]
    )


class _BenchmarkShard:
    """Benchmark items totalling about `MatchCriteria.shard_words` words, and their seed index."""

    def __init__(
        self, items: DataFrame, common_ngrams: DataFrame, criteria: MatchCriteria
    ):
        table = items.select("node", "words").toArrow().sort_by("node")
        words = table["words"].combine_chunks()
        self._criteria = criteria
        self._nodes = table["node"].to_numpy()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._offsets = sizes_to_offsets(words.value_lengths().to_numpy())
        nodes, positions = (
            column.to_numpy() for column in common_ngrams.toArrow().columns
        )
        starts = self._offsets[np.searchsorted(self._nodes, nodes)] + positions
        self._stock = _boilerplate_mask(starts, self._offsets, criteria)
        self._context = items.sparkSession.sparkContext

    def align(self, texts: DataFrame) -> DataFrame:
        """Return the alignments between `texts` and this shard that meet the match criteria."""
        shard_broadcast = self._context.broadcast(
            (self._words, self._offsets, self._stock, self._index())
        )
        nodes, criteria = self._nodes, self._criteria
        column_names = StructType.fromDDL(ALIGNMENT_SCHEMA).names

        def find_matches(texts):
            item_words, item_offsets, is_boilerplate, index = shard_broadcast.value
            words, offsets = hash_words(texts)
            for text_idx, item_idx, span_start, span_end in index.passages(
                words, offsets
            ):
                item_slice = slice(*item_offsets[item_idx : item_idx + 2])
                length = item_slice.stop - item_slice.start
                shift = span_start - offsets[text_idx]
                thresholds = criteria.least_score(length), criteria.similar_score(
                    length
                )
                alignments = find_alignments(
                    item_words[item_slice],
                    is_boilerplate[item_slice],
                    words[span_start:span_end],
                    *thresholds,
                )
                for score, start, end in alignments:
                    similarity = score / (MATCH * length)
                    yield text_idx, nodes[
                        item_idx
                    ], score, shift + start, shift + end, similarity

        def align_batches(batches):
            for batch in split_batches(batches):
                if matches := list(find_matches(batch["text"])):
                    row_indices, *columns = map(pa.array, zip(*matches))
                    key_columns = (
                        batch.select(ROW_KEY_COLUMNS).take(row_indices).columns
                    )
                    yield pa.record_batch(key_columns + columns, column_names)

        result = materialize(
            texts.mapInArrow(align_batches, ALIGNMENT_SCHEMA), "alignments"
        )
        shard_broadcast.unpersist()
        return result

    def _index(self) -> SeedIndex:
        min_scores = [
            self._criteria.least_score(length) for length in np.diff(self._offsets)
        ]
        return SeedIndex(self._words, self._offsets, np.array(min_scores))
