"""Test joining results back to their source rows by row key."""

from pyspark.sql import functions as F

from floorwatch.llm.corpus import select_keyed_texts, filter_by_row_keys


def test_row_keys_distinguish_many_texts_with_same_id(spark):
    # Use enough texts to cause dozens of collisions in a 32-bit hash.
    text_col = F.sha1(F.col("id").cast("string"))
    docs_df = spark.range(600_000).withColumns(
        {"doc_id": F.lit(None).cast("long"), "text": text_col}
    )
    excluded_df = select_keyed_texts(docs_df.filter("id < 300000"))
    assert filter_by_row_keys(docs_df, excluded_df, present=False).count() == 300_000
