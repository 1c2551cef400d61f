"""Shared query inputs: Spark table readers and SQL fragments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators.readings import readings_after_baseline
from floorwatch.sources.dataset import read_table

# Default reference time for time-range queries, fixed to keep results reproducible.
AS_OF = datetime(2025, 4, 4, tzinfo=UTC)

AS_OF_LITERAL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
USABLE_READING_SQL = (
    "isfinite(humidity) AND isfinite(noise_level) AND isfinite(temperature)"
)
RECORD_DATE_SQL = "timezone('UTC', record_time)::DATE"
BASELINE_CUTOFF_SQL = (
    "(SELECT date_trunc('second', max(record_time)) FROM training_snapshot)"
)


def read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live table of scored readings."""
    return read_table(spark, data_dir, "scored_readings")


def read_training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table snapshot used as training data and as the drift baseline."""
    return read_table(spark, data_dir, "training_snapshot")


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric samples for all monitored processes."""
    return read_table(spark, data_dir, "metric_samples")


def read_snapshot_and_new_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshot and the stored readings recorded after it."""
    baseline = read_training_snapshot(spark, data_dir)
    return baseline, readings_after_baseline(
        read_stored_readings(spark, data_dir), baseline
    )
