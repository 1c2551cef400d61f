"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

A delta is a document's token count with a sign: an insert adds it, a delete subtracts it, and an
update does both. A commit applies its deltas to the latest totals without scanning the corpus, so
its cost is proportional to the batch size, and batches may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm.bpe import Vocabulary, encode
from floorwatch.sources.folders import Folder, read_parquet

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)
ESTIMATE_VERSION = "estimate"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer_version` and full-text `n_tokens` per row.

    Null text has zero tokens, duplicate rows are preserved, and other columns are ignored.
    """
    encoded = encode(docs, vocabulary, keep=("doc_id", "source", "lang"))
    counts = {
        "tokenizer_version": F.lit(vocabulary.version),
        "n_tokens": F.size("token_ids"),
    }
    return encoded.withColumns(counts).drop("token_ids")


def estimate_tokens(docs: DataFrame, chars_per_token: float = 4.0) -> DataFrame:
    """Approximate `count_tokens` from `n_chars` for documents that are not yet tokenized."""
    estimate = F.ceil(F.coalesce("n_chars", F.lit(0)) / chars_per_token)
    counts = {"tokenizer_version": F.lit(ESTIMATE_VERSION), "n_tokens": estimate}
    return (
        docs.select("doc_id", "source", "lang", "n_chars")
        .withColumns(counts)
        .drop("n_chars")
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add these documents' counts."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(1).alias("sign"))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract previously added counts."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(-1).alias("sign"))


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace existing counts. Documents may also move to another group."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Versioned token totals, with one snapshot per committed batch under `version=N/batch=ID`."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch of deltas atomically, or skip it and return False if already committed.

        Can be passed directly to `foreachBatch`. Null counts are treated as 0, and deltas with a
        null sign are ignored. Partial aggregation keeps a large source from becoming a hot key.
        If another job commits concurrently, this commit fails and can be retried.
        """
        latest_version = max(self._folder.numbers("version"), default=0)
        if self._folder.glob(f"version=*/batch={batch_id}"):
            return False
        sign = F.col("sign").cast("long")
        deltas = changes.select(*GROUP_COLUMNS, sign, sign * F.col("n_tokens"))
        totals = _sum_deltas(
            self._read(f"version={latest_version}/batch=*").union(deltas)
        )

        def get_next_version_dir() -> Folder:
            if (version_dir := self._folder / f"version={latest_version + 1}").exists():
                raise FileExistsError(
                    f"another job committed to {self._folder.location}"
                )
            return version_dir

        self._folder.publish_version(
            totals.write.format("parquet"), f"batch={batch_id}", get_next_version_dir
        )
        return True

    def totals(self, after: int | None = None) -> DataFrame:
        """Return `n_docs` and `n_tokens` per group, as of the latest commit or of batch `after`.

        A null source or language is a valid group key. Groups that net to zero are omitted. If
        deletes arrive before their inserts, the group's totals are negative until those arrive.
        """
        if after is not None:
            return self._read(f"version=*/batch={after}")
        return self._read(
            f"version={max(self._folder.numbers('version'), default=0)}/batch=*"
        )

    def _read(self, pattern: str) -> DataFrame:
        paths = [
            f"{self._folder.location}/{path}" for path in self._folder.glob(pattern)
        ]
        return read_parquet(self._folder.spark, TOTALS_SCHEMA, paths)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_docs", "n_tokens")
    ]
    return (
        deltas.groupBy(*GROUP_COLUMNS).agg(*sums).filter("n_docs != 0 OR n_tokens != 0")
    )
