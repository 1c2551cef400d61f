"""Jobs that load, update and replay the readings table and its rollup."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.values import has_finite_features
from floorwatch.models.scoring import AnomalyModel, rescore_history
from floorwatch.operators.messages import (
    encode_readings,
    filter_rejected,
    validate_readings,
)
from floorwatch.operators.stations import hourly_station_rollup
from floorwatch.operators.writes import has_key, deduplicate_by_key, upsert_readings
from floorwatch.schemas import FEATURES
from floorwatch.sources.folders import Folder
from floorwatch.sources.scratch import materialize
from floorwatch.sources.tables import DailyTable
from floorwatch.sources.topics import write_messages

HOURLY_ROLLUP_SCHEMA = (
    "station_id string, hour_start timestamp, readings bigint, outliers bigint, unscored bigint, "
    "outlier_rate double, "
    + ", ".join(f"mean_{feature} double" for feature in FEATURES)
)


def build_scored_table(
    readings: DataFrame, location: str, name: str | None = None
) -> DailyTable:
    """Create the readings table if needed and load it, overwriting matching date partitions."""
    table = DailyTable(readings.sparkSession, location).create(name)
    table.replace_days(readings)
    return table


def describe_days(table: DailyTable) -> DataFrame:
    """Return each day's reading, station and outlier counts, and its first and last timestamps."""
    by_date = table.read().groupBy("record_date")
    return by_date.agg(
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.count_if("is_outlier").alias("outliers"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )


def merge_into(table: DailyTable, rows: DataFrame, order: str) -> None:
    """Upsert rows by station and time, keeping the row with the highest `order` value.

    Only the affected date partitions are rewritten.
    """
    table.rewrite_days(
        table.days_of(rows), lambda existing: upsert_readings(existing, rows, order)
    )


def apply_writes(table: DailyTable, writes: DataFrame, quarantine_path: str) -> None:
    """Upsert writes into the table; rows without a key go to a new version of `quarantine_path`."""
    write_quarantine(writes.filter(~has_key()), quarantine_path)
    table.upsert(deduplicate_by_key(writes.filter(has_key()), "write_id"))


def rescore_stale_readings(table: DailyTable, model: AnomalyModel) -> None:
    """Score valid readings not yet scored by this model, rewriting only their date partitions."""
    is_scored = (
        F.col("model_id").eqNullSafe(model.model_id) & F.col("is_outlier").isNotNull()
    )
    is_stale = (has_finite_features(model.scaler.features) & ~is_scored).eqNullSafe(
        True
    )

    def rescore(existing: DataFrame) -> DataFrame:
        # Materialize because scoring is expensive and the write scans its input twice to size
        # the output files.
        rescored = materialize(
            rescore_history(existing.filter(is_stale), model), "rescored"
        )
        return existing.filter(~is_stale).unionByName(rescored)

    table.rewrite_days(table.days_of(table.read().filter(is_stale)), rescore)


def refresh_hourly_rollup(readings: DataFrame, location: str) -> DailyTable:
    """Aggregate complete hours of readings and overwrite only those hours in the rollup table."""
    table = DailyTable(
        readings.sparkSession, location, HOURLY_ROLLUP_SCHEMA, "hour_start"
    ).create()
    updates = materialize(hourly_station_rollup(readings), "rollup")
    hours = updates.select("hour_start").distinct()
    table.rewrite_days(
        table.days_of(updates),
        lambda existing: updates.unionByName(
            existing.join(hours, "hour_start", "left_anti")
        ),
    )
    return table


def publish_readings(
    readings: DataFrame, sink_format: str, options: Mapping[str, str]
) -> None:
    """Publish valid readings in the station message format to a sink such as 'kafka' or 'text'."""
    write_messages(encode_readings(readings), sink_format, options)


def validate_and_quarantine_messages(
    messages: DataFrame, quarantine_path: str
) -> DataFrame:
    """Validate messages and return the `reject_reason` for each.

    Rejected messages are written as a new version under `quarantine_path`.
    """
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    results = validate_readings(messages).select(
        "msg_offset", "sent_at", payload, "reject_reason"
    )
    results = materialize(results, "message-verdicts")
    write_quarantine(filter_rejected(results), quarantine_path)
    return results.select("msg_offset", "reject_reason")


def write_quarantine(rows: DataFrame, quarantine_path: str) -> None:
    """Write a job run's rejected rows as a new version under `quarantine_path`."""
    Folder(rows.sparkSession, quarantine_path).publish_version(
        rows.write.format("parquet")
    )
