"""Compute multiple summaries of a table in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(
    df: DataFrame, summaries: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per summary (a map of column names to aggregates), even for empty input."""
    structs = (
        F.struct(*(aggregate.alias(name) for name, aggregate in summary.items()))
        for summary in summaries
    )
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))
