"""Upsert, audit and reconcile writes to the keyed readings table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.operators.readings import filter_period, get_latest_record_time
from floorwatch.schemas import READING_COLUMNS, READING_KEY


def has_key() -> Column:
    """Check that a write has a non-empty station ID and a timestamp; never evaluates to null."""
    return (F.coalesce("station_id", F.lit("")) != "") & F.col(
        "record_time"
    ).isNotNull()


def deduplicate_by_key(
    df: DataFrame, order: str, key_cols: Sequence[str] = READING_KEY
) -> DataFrame:
    """Keep the row with the highest `order` per key, combining duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), order).alias("_last")
    )
    return latest.select(*key_cols, "_last.*").select(df.columns)


def upsert_readings(
    existing: DataFrame,
    incoming: DataFrame,
    order: str = "write_id",
    key_cols: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Upsert the incoming row with the highest `order` per key, keeping unmatched existing rows.

    Existing rows with a non-null `order` are included in deduplication, so a late or replayed write
    cannot overwrite a newer one.
    """
    incoming_keys = incoming.select(*key_cols).distinct()
    if order in existing.columns:
        matched = existing.filter(F.col(order).isNotNull()).join(
            incoming_keys, list(key_cols), "left_semi"
        )
        incoming = incoming.unionByName(matched, allowMissingColumns=True)
    latest = deduplicate_by_key(incoming, order, key_cols)
    unmatched = existing.join(incoming_keys, list(key_cols), "left_anti")
    return unmatched.unionByName(latest, allowMissingColumns=True).select(
        existing.columns
    )


def overwritten_writes(readings: DataFrame, writes: DataFrame) -> DataFrame:
    """Count the row versions and outlier flags that the writes would overwrite, per station."""
    writes_per_key = (
        writes.filter(has_key())
        .select(
            *READING_KEY,
            "write_id",
            F.col("is_outlier").eqNullSafe(True).alias("alert"),
        )
        .distinct()
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("writes"),
            F.bool_or("alert").alias("written_alert"),
            F.max_by("alert", "write_id").alias("final_alert"),
        )
    )
    existing = readings.select(
        *READING_KEY, F.col("is_outlier").eqNullSafe(True).alias("old_alert")
    )
    is_alert_lost = (F.col("written_alert") | F.col("old_alert")) & ~F.col(
        "final_alert"
    )
    return (
        writes_per_key.join(existing, list(READING_KEY), "left")
        .groupBy("station_id")
        .agg(
            F.sum("writes").alias("writes"),
            F.count("*").alias("written_keys"),
            (F.sum("writes") + F.count("old_alert") - F.count("*")).alias(
                "overwritten"
            ),
            F.count_if(is_alert_lost).alias("lost_alerts"),
        )
    )


def snapshot_reconciliation(snapshot: DataFrame, readings: DataFrame) -> DataFrame:
    """Return keys where the snapshot and table differ, up to the snapshot's latest record time."""
    value_cols = [name for name in READING_COLUMNS if name not in READING_KEY]
    period_readings = filter_period(readings, None, get_latest_record_time(snapshot))
    snapshot_df = snapshot.select(*READING_KEY, F.struct(*value_cols).alias("then"))
    table_df = period_readings.select(*READING_KEY, F.struct(*value_cols).alias("now"))
    snapshot_row = F.col("then")
    table_row = F.col("now")
    column_diffs = (
        F.when(~snapshot_row[name].eqNullSafe(table_row[name]), name)
        for name in value_cols
    )
    changed_cols = F.concat_ws(",", *column_diffs)
    diff_type = (
        F.when(table_row.isNull(), "only_snapshot")
        .when(snapshot_row.isNull(), "only_table")
        .when(changed_cols != "", "changed")
    )
    return (
        snapshot_df.join(table_df, list(READING_KEY), "full")
        .select(
            *READING_KEY,
            diff_type.alias("difference"),
            F.when(
                snapshot_row.isNotNull() & table_row.isNotNull(), changed_cols
            ).alias("changed_columns"),
        )
        .filter("difference IS NOT NULL")
    )
