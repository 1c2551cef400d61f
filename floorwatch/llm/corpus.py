"""Corpus table readers and row key helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.operators.balance import broadcast_if_small
from floorwatch.sources.dataset import table_path
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_KEY_COLUMNS = ["doc_key", "variant"]
MAX_DOC_ID = 2**63 - 1
SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full `documents`, `embeddings` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small for a scan to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    table_bytes = Folder(spark, table_path(data_dir, "documents")).size()
    return (
        docs.repartition(cores)
        if table_bytes < cores * SMALL_TABLE_BYTES_PER_CORE
        else docs
    )


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key_columns() -> list[Column]:
    """Return the composite key for joining results back to rows, even with null or duplicate ids.

    `doc_key` is the id, with null mapped to `MAX_DOC_ID`. `variant` is a 64-bit hash of the text.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return [doc_key.alias("doc_key"), F.xxhash64(text_bytes()).alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, the row key columns and `text` as bytes."""
    return docs.select(
        F.col("doc_id").cast("long"), *row_key_columns(), text_bytes().alias("text")
    )


def filter_by_row_keys(
    docs: DataFrame, keys: DataFrame, present: bool = True
) -> DataFrame:
    """Return the rows whose row key is in `keys`, or is not in `keys` if `present` is false.

    The keys are counted first, and texts are shuffled only if there are too many keys to broadcast.
    Keys are deduplicated and materialized so that Spark can split a hot key across tasks.
    """
    keys = broadcast_if_small(
        materialize(keys.select(*ROW_KEY_COLUMNS).distinct(), "listed")
    )
    conditions = [
        expr == keys[name] for expr, name in zip(row_key_columns(), ROW_KEY_COLUMNS)
    ]
    return docs.join(keys, conditions, "left_semi" if present else "left_anti")
