"""Drift queries that compare new readings against the training snapshot."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models.store import ModelStore
from floorwatch.operators import drift, histograms
from floorwatch.plans import backtests, drift_history, retraining
from floorwatch.queries.inputs import (
    read_snapshot_and_new_readings,
    read_stored_readings,
)
from floorwatch.sources.dataset import table_path
from floorwatch.sources.scratch import create_scratch_folder


def drift_report(
    spark: SparkSession, data_dir: str, alpha: float = drift.ALPHA
) -> DataFrame:
    """Return each feature's Kolmogorov-Smirnov test result, Wasserstein distance and drift flag."""
    return drift.drift_report(
        *read_snapshot_and_new_readings(spark, data_dir), alpha=alpha
    )


def approx_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-feature KS and Wasserstein distances from histograms to screen large tables."""
    return histograms.approx_drift_report(
        *read_snapshot_and_new_readings(spark, data_dir)
    )


def drift_by_station(
    spark: SparkSession, data_dir: str, alpha: float = drift.ALPHA
) -> DataFrame:
    """Test each station's sensors for drift against that station's baseline in the snapshot."""
    return drift.drift_by_station(
        *read_snapshot_and_new_readings(spark, data_dir), alpha=alpha
    )


def drift_by_day(
    spark: SparkSession, data_dir: str, alpha: float = drift.ALPHA
) -> DataFrame:
    """Measure each feature's daily drift from the snapshot to identify when drift began."""
    return drift.drift_by_day(
        *read_snapshot_and_new_readings(spark, data_dir), alpha=alpha
    )


def drift_check_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for drift, retrain and promote in a scratch store if needed, and return the result."""
    check = retraining.drift_check_and_retrain(
        spark,
        table_path(data_dir, "scored_readings"),
        table_path(data_dir, "training_snapshot"),
        ModelStore(spark, create_scratch_folder(spark, "models"), base=data_dir),
        snapshot_format="parquet",
    )
    return check.to_frame(spark)


def drift_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a drift check as of the end of each week with readings and return the saved reports."""
    reports = drift_history.run_drift_checks(
        spark,
        table_path(data_dir, "scored_readings"),
        table_path(data_dir, "training_snapshot"),
        drift_history.get_week_end_times(read_stored_readings(spark, data_dir)),
        create_scratch_folder(spark, "drift-reports"),
        snapshot_format="parquet",
    )
    return reports.read()


def rolling_drift_backtest(
    spark: SparkSession, data_dir: str, alpha: float = drift.ALPHA
) -> DataFrame:
    """Backtest daily drift checks, updating the baseline after each retraining."""
    return backtests.rolling_drift_backtest(
        *read_snapshot_and_new_readings(spark, data_dir), alpha=alpha
    )


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, alpha: float = drift.ALPHA
) -> DataFrame:
    """Compare daily alerts between drift-triggered retraining and a static model."""
    return backtests.walk_forward_retraining(
        *read_snapshot_and_new_readings(spark, data_dir), alpha=alpha
    )
