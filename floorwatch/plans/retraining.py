"""Check new readings for drift and replace the active model when drift is detected."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from floorwatch.models.forest import FALLBACK_SETTINGS, ForestSettings
from floorwatch.models.store import ModelNotFoundError, ModelStore
from floorwatch.models.training import TooFewReadingsError, train_model
from floorwatch.operators.drift import ALPHA, drift_report
from floorwatch.operators.readings import readings_after_baseline, get_key_columns
from floorwatch.plans.drift_history import DriftReports
from floorwatch.plans.training import record_training
from floorwatch.sources.folders import READ_ERRORS
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.snapshots import read_snapshot
from floorwatch.sources.tables import scan_readings

DRIFT_CHECK_SCHEMA = (
    "status string, new_rows bigint, drifted_features string, training_rows bigint, "
    "n_estimators int, outlier_rows bigint, previous_model_id string, model_id string"
)
DRIFT_METRICS = ("ks_statistic", "ks_p_value", "wasserstein_distance")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftCheck:
    """The result of a drift check and any retraining it triggered.

    `report` holds the per-feature test results, and `model_id` is the active model after the check.
    `status` is 'no_new_data', 'no_drift', 'retrained' or 'no_training_rows' (drift was detected,
    but no new reading is complete enough to train on).
    """

    status: str
    new_rows: int
    previous_model_id: str | None
    model_id: str | None
    report: Sequence[Row] = ()
    drifted_features: str = ""
    training_rows: int | None = None
    n_estimators: int | None = None
    outlier_rows: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the result as a single-row DataFrame, excluding `report`."""
        return create_local_dataframe(spark, [vars(self)], DRIFT_CHECK_SCHEMA)


def retrain_on_drift(
    baseline: DataFrame,
    current: DataFrame,
    store: ModelStore,
    alpha: float = ALPHA,
    row_id: Sequence[str] | None = None,
    model_id: str | None = None,
    settings: ForestSettings | None = None,
    reports: DriftReports | None = None,
) -> DriftCheck:
    """If any feature drifted, train on the `current` readings only and promote the new model.

    `settings` defaults to the active model's settings. That model stays active until the new one
    is fully saved. Test results are saved to `reports` first, regardless of outcome.
    """
    previous_id = _active_model_id(store)
    new_row_count = current.count()
    report = sorted(drift_report(baseline, current, alpha=alpha).collect())
    for row in report:
        log.info("drift test: %s", row.asDict())
    drifted_features = ",".join(row["feature"] for row in report if row["drifted"])
    status = (
        "drift" if drifted_features else "no_drift" if new_row_count else "no_new_data"
    )
    if reports:
        reports.save_check(datetime.now(UTC), status, report)
    check = DriftCheck(
        status, new_row_count, previous_id, previous_id, report, drifted_features
    )
    if not drifted_features:
        return check

    settings = settings or _get_active_settings(store)
    try:
        run = train_model(
            current,
            settings,
            row_id=row_id or get_key_columns(current),
            model_id=model_id,
        )
    except TooFewReadingsError:
        return replace(check, status="no_training_rows")
    metrics = {
        f"{row['feature']}_{name}": row[name]
        for row in report
        for name in DRIFT_METRICS
    }
    outlier_count = record_training(store, run, f"drift in {drifted_features}", metrics)
    if run.model.model_id != previous_id:
        store.promote_model(run.model.model_id)
    return replace(
        check,
        status="retrained",
        model_id=run.model.model_id,
        training_rows=run.pca.training_rows,
        n_estimators=settings.n_estimators,
        outlier_rows=outlier_count,
    )


def drift_check_and_retrain(
    spark: SparkSession,
    table_path: str,
    snapshot_path: str,
    store: ModelStore,
    snapshot_format: str = "csv",
    moving_baseline: bool = False,
    alpha: float = ALPHA,
) -> DriftCheck:
    """Run `retrain_on_drift` on the table's readings that are newer than the baseline.

    The baseline defaults to the snapshot, so the same drift triggers retraining on every call.
    With `moving_baseline`, the active model's saved training rows are used instead, if available.
    Every report is saved under the store's `drift_reports` directory.
    """
    active_id = _active_model_id(store) if moving_baseline else None
    baseline = store.training_rows(active_id) if active_id else None
    if baseline is None:
        baseline = read_snapshot(spark, snapshot_path, snapshot_format)
    current = readings_after_baseline(
        scan_readings(spark, table_path), baseline, exact=moving_baseline
    )
    reports = DriftReports(spark, f"{store.location}/drift_reports")
    return retrain_on_drift(baseline, current, store, alpha, reports=reports)


def _active_model_id(store: ModelStore) -> str | None:
    try:
        return store.active_model_id()
    except ModelNotFoundError:
        return None


def _get_active_settings(store: ModelStore) -> ForestSettings:
    try:
        return store.load_model().settings
    except (ModelNotFoundError, *READ_ERRORS) as error:
        log.warning(
            "retraining with %s because no model loads: %s", FALLBACK_SETTINGS, error
        )
        return FALLBACK_SETTINGS
