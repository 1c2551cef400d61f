"""Queries that build, export, restore, update and audit the readings table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models.store import ModelStore
from floorwatch.operators import writes
from floorwatch.operators.balance import spread
from floorwatch.plans import backups, maintenance
from floorwatch.queries.inputs import (
    RECORD_DATE_SQL,
    read_training_snapshot,
    read_stored_readings,
)
from floorwatch.schemas import READING_COLUMNS
from floorwatch.sources.dataset import read_table, table_path
from floorwatch.sources.scratch import create_scratch_folder
from floorwatch.sources.snapshots import export_snapshot, read_snapshot


def export_training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole table as a CSV snapshot and read it back losslessly."""
    output_dir = create_scratch_folder(spark, "snapshot")
    export_snapshot(spread(read_stored_readings(spark, data_dir)), output_dir)
    return read_snapshot(spark, output_dir)


EXPORT_TRAINING_SNAPSHOT_SQL = """
SELECT * REPLACE (nullif(model_id, '') AS model_id) FROM scored_readings
"""


def build_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a new date-partitioned table and return per-partition statistics."""
    table = maintenance.build_scored_table(
        read_stored_readings(spark, data_dir),
        create_scratch_folder(spark, "table"),
        _make_scratch_table_name(spark),
    )
    return maintenance.describe_days(table)


BUILD_SCORED_TABLE_SQL = f"""
SELECT {RECORD_DATE_SQL} AS record_date, count(*) AS readings, count(DISTINCT station_id) AS stations,
       count(*) FILTER (is_outlier) AS outliers,
       min(record_time) AS first_time, max(record_time) AS last_time
FROM scored_readings GROUP BY ALL
"""


def restore_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw lines of a CSV backup into a new keyed table."""
    scratch_dir = create_scratch_folder(spark, "restore")
    table = backups.restore_backup(
        spark,
        table_path(data_dir, "backup_lines"),
        f"{scratch_dir}/table",
        f"{scratch_dir}/quarantine",
        _make_scratch_table_name(spark),
        backup_format="parquet",
    )
    return table.rows().select(*READING_COLUMNS)


def bootstrap_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new table by running the initial training pipeline end to end."""
    scratch_dir = create_scratch_folder(spark, "bootstrap")
    table = backups.bootstrap_scored_table(
        spark,
        table_path(data_dir, "scored_readings"),
        f"{scratch_dir}/exports",
        ModelStore(spark, f"{scratch_dir}/models"),
        f"{scratch_dir}/table",
    )
    return table.rows().select(*READING_COLUMNS)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending writes into a copy of the table, keeping the latest write for each key."""
    scratch_dir = create_scratch_folder(spark, "upsert")
    table = maintenance.build_scored_table(
        read_stored_readings(spark, data_dir), f"{scratch_dir}/table"
    )
    pending_writes_df = read_table(spark, data_dir, "reading_writes")
    maintenance.apply_writes(table, pending_writes_df, f"{scratch_dir}/quarantine")
    return table.rows().select(*READING_COLUMNS)


UPSERT_READINGS_SQL = """
SELECT * EXCLUDE (write_id) FROM (FROM scored_readings UNION ALL BY NAME FROM reading_writes)
WHERE station_id <> '' AND record_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, record_time ORDER BY write_id DESC NULLS LAST) = 1
"""


def hourly_station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly rollup of each station's reading count, outlier rate and mean sensor values."""
    output_dir = create_scratch_folder(spark, "hourly-rollup")
    return maintenance.refresh_hourly_rollup(
        read_stored_readings(spark, data_dir), output_dir
    ).rows()


HOURLY_STATION_ROLLUP_SQL = """
SELECT station_id, time_bucket(INTERVAL 1 HOUR, record_time, 'UTC') AS hour_start,
       count(*) AS readings, count(*) FILTER (is_outlier) AS outliers,
       count(*) FILTER (is_outlier IS NULL) AS unscored, avg(is_outlier::INT) AS outlier_rate,
       avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity,
       avg(noise_level) FILTER (isfinite(noise_level)) AS mean_noise_level,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature
FROM scored_readings GROUP BY ALL
"""


def overwritten_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and outlier flags overwritten by writes to the same key, per station."""
    pending_writes_df = read_table(spark, data_dir, "reading_writes")
    return writes.overwritten_writes(
        read_stored_readings(spark, data_dir), pending_writes_df
    )


OVERWRITTEN_WRITES_SQL = """
WITH versions AS (
    FROM scored_readings UNION BY NAME
    FROM reading_writes WHERE station_id <> '' AND record_time IS NOT NULL
), written AS (
    SELECT station_id, count(write_id) AS writes, count(*) - 1 AS overwritten,
           bool_or(is_outlier)
               AND last(is_outlier ORDER BY write_id NULLS FIRST) IS NOT TRUE AS lost
    FROM versions GROUP BY station_id, record_time HAVING writes > 0
)
SELECT station_id, sum(writes)::BIGINT AS writes, count(*) AS written_keys,
       sum(overwritten)::BIGINT AS overwritten, count(*) FILTER (lost) AS lost_alerts
FROM written GROUP BY station_id
"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the training snapshot and the live table."""
    live_df = read_stored_readings(spark, data_dir)
    return writes.snapshot_reconciliation(
        read_training_snapshot(spark, data_dir), live_df
    )


SNAPSHOT_RECONCILIATION_SQL = """
WITH compared AS (
    SELECT station_id, record_time,
           CASE WHEN t.station_id IS NULL THEN 'only_snapshot'
                WHEN s.station_id IS NULL THEN 'only_table' ELSE 'changed' END AS difference,
           CASE WHEN difference = 'changed' THEN concat_ws(',',
               if(s.humidity IS DISTINCT FROM t.humidity, 'humidity', NULL),
               if(s.noise_level IS DISTINCT FROM t.noise_level, 'noise_level', NULL),
               if(s.temperature IS DISTINCT FROM t.temperature, 'temperature', NULL),
               if(s.is_outlier IS DISTINCT FROM t.is_outlier, 'is_outlier', NULL),
               if(s.model_id IS DISTINCT FROM t.model_id, 'model_id', NULL)) END AS changed_columns
    FROM training_snapshot s FULL JOIN (
        FROM scored_readings WHERE record_time <= (SELECT max(record_time) FROM training_snapshot)
    ) t USING (station_id, record_time)
)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
"""


def _make_scratch_table_name(spark: SparkSession) -> str:
    """Return a unique table name in a namespace located in scratch space instead of the warehouse."""
    statement = "CREATE NAMESPACE IF NOT EXISTS floorwatch_scratch LOCATION {folder}"
    spark.sql(statement, folder=create_scratch_folder(spark, "namespace"))
    return f"floorwatch_scratch.scored_readings_{uuid4().hex}"
