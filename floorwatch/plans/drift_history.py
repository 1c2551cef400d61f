"""Run scheduled drift checks and persist every report, regardless of outcome."""

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.clock import epoch_micros, utc_date
from floorwatch.operators.drift import ALPHA, drift_as_of
from floorwatch.operators.readings import readings_after_baseline
from floorwatch.sources.folders import Folder
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.snapshots import read_snapshot
from floorwatch.sources.tables import scan_readings

DRIFT_REPORTS_SCHEMA = (
    "checked_at timestamp, feature string, status string, "
    "baseline_count bigint, current_count bigint, "
    "ks_statistic double, ks_p_value double, wasserstein_distance double, drifted boolean"
)


class DriftReports:
    """Drift report store with one row per check and feature.

    Each check is written atomically and is never overwritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def save(self, reports: DataFrame) -> None:
        """Append reports, writing one partition per check."""
        keyed_reports = reports.withColumn("check", F.unix_micros("checked_at"))
        self._folder.publish_partitions(keyed_reports, "check")

    def save_check(
        self, checked_at: datetime, status: str, results: Sequence[Row]
    ) -> None:
        """Append a single check from its `drift_report` rows."""
        rows = [
            row.asDict() | {"checked_at": checked_at, "status": status}
            for row in results
        ]
        self.save(
            create_local_dataframe(
                self._folder.spark, rows, DRIFT_REPORTS_SCHEMA
            ).coalesce(1)
        )

    def missing(self, check_times: Sequence[datetime]) -> list[datetime]:
        """Return the check times that have no saved report."""
        saved_checks = set(self._folder.numbers("check"))
        return [ts for ts in check_times if epoch_micros(ts) not in saved_checks]

    def read(self) -> DataFrame:
        """Read all saved reports."""
        return self._folder.read(DRIFT_REPORTS_SCHEMA)


def get_week_end_times(readings: DataFrame) -> list[datetime]:
    """Return the end time (Monday 00:00 UTC) of each Monday-to-Sunday week with readings."""
    mondays = readings.select(F.next_day(utc_date("record_time"), "Monday")).distinct()
    return sorted(datetime.combine(row[0], time(), UTC) for row in mondays.collect())


def run_drift_checks(
    spark: SparkSession,
    table_path: str,
    snapshot_path: str,
    check_times: Sequence[datetime],
    location: str,
    snapshot_format: str = "csv",
    alpha: float = ALPHA,
) -> DriftReports:
    """Backfill missing reports, each covering readings from the snapshot to its check time."""
    reports = DriftReports(spark, location)
    if pending_times := reports.missing(check_times):
        baseline = read_snapshot(spark, snapshot_path, snapshot_format)
        new_readings = readings_after_baseline(
            scan_readings(spark, table_path), baseline
        )
        reports.save(drift_as_of(baseline, new_readings, pending_times, alpha=alpha))
    return reports
