"""Pipeline that turns raw documents into training-ready token ids.

Each stage consumes the output of the previous one. All but the last return the columns of
`documents` and ignore any others. Empty input produces empty output, and a null id, language,
source or length is passed through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm import bpe
from floorwatch.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from floorwatch.llm.decontamination import decontaminate
from floorwatch.llm.jaccard import drop_near_duplicates
from floorwatch.llm.language import identify_language, train_language_model
from floorwatch.llm.secret_scan import BlobLedger, scan_secrets
from floorwatch.llm.spans import redact
from floorwatch.sources.scratch import materialize, create_scratch_folder

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    Texts that are null or contain no letters score 0 and are dropped. If no document is labelled,
    all are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored_df = identify_language(docs, train_language_model(docs))
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id per group.

    Null and blank texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table; null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and update `n_chars`; rows without secrets are unchanged."""
    ledger = BlobLedger(spark, create_scratch_folder(spark, "ledger"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        scan_secrets(docs.select(*DOCUMENT_COLUMNS), ledger)
        .withColumn("text", redact(F.col("text"), F.col("secrets")))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source, `token_ids` and token count.

    `decoded_sha256` is the hash of the decoded text, which consumers can use to verify their own
    vocabulary. A null text has no tokens.
    """
    encoded_df = bpe.encode(
        docs, bpe.load_vocabulary(), ("doc_id", "lang", "source"), verify=True
    )
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).withColumnRenamed(
        "decoded", "decoded_sha256"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
