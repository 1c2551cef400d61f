"""Batch and streaming readers for a plant's tables, stored in one folder as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch import schemas

TABLE_SCHEMAS = {
    "scored_readings": schemas.READINGS_SCHEMA,
    "training_snapshot": schemas.READINGS_SCHEMA,
    "sensor_messages": schemas.MESSAGES_SCHEMA,
    "reading_writes": schemas.WRITES_SCHEMA,
    "backup_lines": schemas.BACKUP_LINES_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLES_SCHEMA,
    "broker_samples": schemas.METRIC_SAMPLES_SCHEMA,
    "dashboard_panels": schemas.DASHBOARD_PANELS_SCHEMA,
    "model_runs": schemas.MODEL_RUNS_SCHEMA,
    "model_scalers": schemas.MODEL_SCALERS_SCHEMA,
    "model_nodes": schemas.MODEL_NODES_SCHEMA,
    "model_promotions": schemas.MODEL_PROMOTIONS_SCHEMA,
}
BATCH_BYTES_PER_CORE = 64 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def batch_limit_options(spark: SparkSession, batch_bytes: int = 0) -> dict[str, int]:
    """Return the option limiting a file stream's micro-batch size; the default scales with cores."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": batch_bytes or default_bytes}


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 0
) -> DataFrame:
    """Stream existing and new files in micro-batches of up to `batch_bytes` (at least one file)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        **batch_limit_options(spark, batch_bytes)
    )
    # A file stream requires a folder or a glob, not a single file; the braces make the path a glob.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
