"""Language identification with a small byte-level recurrent network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.corpus import text_bytes
from floorwatch.llm.kernels import gru
from floorwatch.llm.kernels.arrays import unpack_bytes

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.Network | None


def train_language_model(
    labelled: DataFrame,
    sample_rows: int = 8000,
    sample_chars: int = 512,
    hidden_units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with no label or no letters.

    The network is fitted on at most `sample_rows` excerpts of `sample_chars` characters. Sampling
    is balanced across languages and hash-based, so the model does not depend on the partitioning.
    Increase `hidden_units` when there are many languages, at the cost of slower inference.
    """
    sample = _sample_excerpts(labelled, sample_rows, sample_chars, seed)
    if not sample:
        return LanguageModel((), None)
    languages = tuple(sorted({row.lang for row in sample}))
    labels = np.array([languages.index(row.lang) for row in sample])
    data, offsets = unpack_bytes(pa.array([row.excerpt for row in sample]))
    return LanguageModel(
        languages, gru.train(data, offsets, labels, hidden_units, steps, seed)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, replacing any existing columns with those names.

    Each byte of `text` gets a probability per language, and the score is the highest mean. Texts
    that are null or have no letters get `und` and 0, as do all texts if the model is untrained.
    Rows are scored independently from `text` alone, without a shuffle.
    """
    labels = pa.array([UNDETERMINED, *model.languages])
    network = model.network

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(labels)))
        if network:
            has_letter = pc.match_substring_regex(
                texts.cast(pa.string(), safe=False), LETTER_PATTERN
            )
            probs = gru.predict_probabilities(
                network, *unpack_bytes(texts.filter(has_letter))
            )
            scores[np.asarray(has_letter), 1:] = probs
        best = [
            labels.take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(best, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so predicate pushdown does not run inference a second time.
    scored = docs.withColumn("lang_pred", predict.asNondeterministic()(text_bytes()))
    prediction = F.col("lang_pred")
    return scored.withColumns(
        {"score": prediction["score"], "lang_pred": prediction["lang_pred"]}
    )


def is_held_out() -> Column:
    """Flag the third of the documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _sample_excerpts(
    labelled: DataFrame, max_rows: int, max_chars: int, seed: int
) -> list:
    labelled = labelled.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    counts = (
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").take(max_rows)
    )
    if not counts:
        return []
    fractions = F.create_map(
        *(F.lit(x) for lang, n in counts for x in (lang, max_rows / len(counts) / n))
    )
    sample_hash = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40))
    start = sample_hash % F.greatest(F.length("text") - max_chars + 1, F.lit(1)) + 1
    return (
        labelled.filter(sample_hash < fractions[F.col("lang")] * (1 << 40))
        .select(
            "lang", F.substring("text", start.cast("int"), max_chars).alias("excerpt")
        )
        .filter(F.col("excerpt").rlike(LETTER_PATTERN))
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "lang")
        .take(max_rows)
    )
