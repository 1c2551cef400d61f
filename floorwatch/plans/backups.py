"""Jobs that write CSV backups and restore tables from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.models.forest import ForestSettings
from floorwatch.models.scoring import rescore_history
from floorwatch.models.store import ModelStore
from floorwatch.models.training import TooFewReadingsError
from floorwatch.operators.backup_lines import parse_backup_lines
from floorwatch.operators.balance import spread
from floorwatch.operators.ordering import with_row_number
from floorwatch.plans.maintenance import (
    build_scored_table,
    merge_into,
    write_quarantine,
)
from floorwatch.plans.training import train_initial_model
from floorwatch.schemas import BACKUP_LINES_SCHEMA, READING_COLUMNS
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import materialize
from floorwatch.sources.snapshots import export_snapshot, read_snapshot
from floorwatch.sources.tables import DailyTable, scan_readings


def rescore_history_to_backup(
    spark: SparkSession,
    snapshot_path: str,
    store: ModelStore,
    model_id: str,
    backup_path: str,
    snapshot_format: str = "csv",
) -> str:
    """Rescore the snapshot with the given model, write it as CSV and return the output path."""
    model = store.load_model(model_id)
    history = spread(read_snapshot(spark, snapshot_path, snapshot_format))
    return export_snapshot(rescore_history(history, model), backup_path)


def read_backup_lines(
    spark: SparkSession, backup_path: str, backup_format: str = "csv"
) -> DataFrame:
    """Read `line_no` and `line` from CSV files in filename order, or from a Parquet table."""
    if backup_format == "parquet":
        return spark.read.schema(BACKUP_LINES_SCHEMA).parquet(backup_path)
    if backup_format != "csv":
        raise ValueError(f"a backup is csv or parquet, not {backup_format!r}")
    lines = spark.read.text(
        Folder(spark, backup_path).newest_version().location
    ).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("in_block"),
    )
    order_cols = ["file_path", "file_block_start", "in_block"]
    numbered = with_row_number(materialize(lines, "backup-lines"), order_cols)
    return numbered.selectExpr("position AS line_no", "value AS line")


def restore_backup(
    spark: SparkSession,
    backup_path: str,
    table_path: str,
    quarantine_path: str,
    table_name: str | None = None,
    backup_format: str = "csv",
) -> DailyTable:
    """Create the table if needed and upsert a backup into it, keeping the last line per key.

    Rejected lines are written to a new version under `quarantine_path` with line number and reason.
    """
    target = DailyTable(spark, table_path).create(table_name)
    is_rejected = F.col("reject_reason").isNotNull()
    parsed = parse_backup_lines(read_backup_lines(spark, backup_path, backup_format))
    parsed = materialize(
        parsed.withColumn("line", F.when(is_rejected, F.col("line"))), "backup"
    )
    write_quarantine(
        parsed.filter(is_rejected).select("line_no", "line", "reject_reason"),
        quarantine_path,
    )
    merge_into(
        target,
        parsed.filter(~is_rejected).select("line_no", *READING_COLUMNS),
        "line_no",
    )
    return target


def bootstrap_scored_table(
    spark: SparkSession,
    source: str,
    export_dir: str,
    store: ModelStore,
    table_path: str,
    table_name: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DailyTable:
    """Run the initial training pipeline: export, train, promote, rescore, back up and load.

    The snapshot and backup are stored under `export_dir`. Each step is atomic and the load
    overwrites whole days, so the job is safe to rerun after an interruption. If there are no valid
    readings, no model is trained or promoted and the rows are loaded unscored.
    """
    snapshot_path = export_snapshot(
        spread(scan_readings(spark, source)), f"{export_dir}/snapshot"
    )
    try:
        model_id = train_initial_model(
            spark, snapshot_path, store, settings
        ).model.model_id
    except TooFewReadingsError:
        null_predictions = {
            "is_outlier": F.expr("boolean(NULL)"),
            "model_id": F.expr("string(NULL)"),
        }
        unscored = read_snapshot(spark, snapshot_path).withColumns(null_predictions)
        backup_path = export_snapshot(unscored, f"{export_dir}/backup")
    else:
        store.promote_model(model_id)
        backup_path = rescore_history_to_backup(
            spark, snapshot_path, store, model_id, f"{export_dir}/backup"
        )
    return build_scored_table(read_snapshot(spark, backup_path), table_path, table_name)
