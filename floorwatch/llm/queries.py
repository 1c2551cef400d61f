"""Queries that run the corpus operators on full tables, replacing long outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm import bpe, language, pii, secret_scan, token_counts
from floorwatch.llm.corpus import read_corpus_table, read_documents
from floorwatch.llm.decontamination import find_contamination
from floorwatch.llm.embeddings import cluster_embeddings
from floorwatch.llm.jaccard import cluster_near_duplicates
from floorwatch.llm.pii_labelers import BASE_KINDS
from floorwatch.llm.spans import format_spans, filter_spans_by_kind
from floorwatch.llm.substrings import remove_seen_passages
from floorwatch.llm.suffix_array import remove_repeated_bytes
from floorwatch.sources.scratch import create_scratch_folder


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, starting from an empty ledger."""
    ledger = secret_scan.BlobLedger(spark, create_scratch_folder(spark, "ledger"))
    scanned = secret_scan.scan_secrets(read_documents(spark, data_dir), ledger)
    spans = F.col("secrets")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select(
        "doc_id", *_span_summary(spans, filter_spans_by_kind(spans, *kinds), kinds)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document."""
    findings = pii.find_personal_data(read_documents(spark, data_dir))
    base_spans = F.filter("spans", lambda span: span["base"])
    return findings.select(
        "doc_id", *_span_summary(F.col("spans"), base_spans, BASE_KINDS)
    )


def seen_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that already appear in an earlier document."""
    deduped = remove_seen_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _digest("kept").alias("kept_sha256")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label whose cosine similarity is at least 0.93."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-document token counts into a new rollup and return its totals."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), bpe.load_vocabulary()
    )
    rollup = token_counts.TokenRollup(spark, create_scratch_folder(spark, "rollup"))
    rollup.commit(token_counts.build_insert_deltas(counts), 0)
    return rollup.totals()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once in the corpus."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir))
    return deduped.withColumn("kept_sha256", _digest("kept")).drop("kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), bpe.load_vocabulary(), verify=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest("decoded").alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~language.is_held_out()))
    scored = language.identify_language(docs, model)
    return scored.select(
        "doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def _digest(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of the base spans, plus a formatted list of all spans."""
    counts = [
        F.size(filter_spans_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        _digest(format_spans(base_spans)).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
