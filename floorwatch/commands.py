"""Detect anomalies and drift in factory sensor readings."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models.forest import ForestSettings
from floorwatch.models.serving import predict_requests
from floorwatch.models.store import ModelStore
from floorwatch.operators import outliers, views
from floorwatch.operators.drift import ALPHA
from floorwatch.plans import (
    backups,
    dashboard,
    drift_history,
    maintenance,
    retraining,
    training,
)
from floorwatch.schemas import (
    DASHBOARD_PANELS_SCHEMA,
    METRIC_SAMPLES_SCHEMA,
    READINGS_SCHEMA,
    REQUESTS_SCHEMA,
    WRITES_SCHEMA,
)
from floorwatch.sources.snapshots import export_snapshot, read_snapshot
from floorwatch.sources.tables import DailyTable, scan_readings
from floorwatch.sources.topics import bounded_reader, read_message_stream
from floorwatch.streaming.ingest import (
    DeduplicateReadings,
    IngestQuality,
    UpsertReadings,
)
from floorwatch.streaming.job import format_sink
from floorwatch.streaming.monitors import CounterRates, DriftMonitor
from floorwatch.streaming.scoring import (
    ModelHotSwap,
    OutlierWindows,
    RetrainLoop,
    ScoreAndStore,
)
from floorwatch.streaming.stations import (
    LatestAnomaliesBoard,
    StationStatus,
    TrailingResiduals,
)

# Job name -> (job class, required inputs, source schema or None for a message stream).
STREAM_JOBS = {
    "score-and-store": (ScoreAndStore, ("store", "table", "name"), None),
    "model-hot-swap": (ModelHotSwap, ("store",), None),
    "outlier-windows": (OutlierWindows, ("store",), None),
    "retrain-loop": (RetrainLoop, ("store", "baseline"), None),
    "ingest-quality": (IngestQuality, (), None),
    "drop-resends": (DeduplicateReadings, (), None),
    "station-status": (StationStatus, (), None),
    "trailing-residuals": (TrailingResiduals, (), None),
    "drift-monitor": (DriftMonitor, ("baseline",), None),
    "upsert-readings": (UpsertReadings, ("table", "name"), WRITES_SCHEMA),
    "latest-anomalies": (LatestAnomaliesBoard, (), READINGS_SCHEMA),
    "counter-rates": (CounterRates, (), METRIC_SAMPLES_SCHEMA),
}


def export(spark: SparkSession, table: str, snapshot: str) -> None:
    """Export the readings table as a CSV training snapshot."""
    print(export_snapshot(scan_readings(spark, table), snapshot))


def train(
    spark: SparkSession,
    snapshot: str,
    store: str,
    snapshot_format: str = "csv",
    trees: int = ForestSettings.n_estimators,
    contamination: str = str(ForestSettings.contamination),
    seed: int = ForestSettings.random_state,
    promote: bool = False,
) -> None:
    """Train a model on a snapshot and log the run; contamination is a fraction or 'auto'."""
    outlier_fraction = None if contamination == "auto" else float(contamination)
    settings = ForestSettings(trees, outlier_fraction, seed)
    model_store = ModelStore(spark, store)
    run = training.train_initial_model(
        spark, snapshot, model_store, settings, snapshot_format
    )
    if promote:
        model_store.promote_model(run.model.model_id)
    print(run.model.model_id)


def train_stations(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Train and save one model per station."""
    return training.train_station_models(scan_readings(spark, table), output)


def bootstrap(
    spark: SparkSession,
    source: str,
    exports: str,
    store: str,
    table: str,
    name: str = "",
) -> DataFrame:
    """Export readings, train and promote an initial model, and load scored rows to a new table."""
    model_store = ModelStore(spark, store)
    scored_table = backups.bootstrap_scored_table(
        spark, source, exports, model_store, table, name
    )
    return outliers.outlier_summary(scored_table.rows())


def check_drift(
    spark: SparkSession,
    table: str,
    snapshot: str,
    store: str,
    snapshot_format: str = "csv",
    moving_baseline: bool = False,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test readings newer than the snapshot for drift; retrain and promote if it is detected."""
    drift_check = retraining.drift_check_and_retrain(
        spark,
        table,
        snapshot,
        ModelStore(spark, store),
        snapshot_format,
        moving_baseline,
        alpha,
    )
    return drift_check.to_frame(spark)


def weekly_drift(
    spark: SparkSession,
    table: str,
    snapshot: str,
    reports: str,
    snapshot_format: str = "csv",
) -> DataFrame:
    """Backfill missing end-of-week drift reports for completed weeks and list all reports."""
    cutoffs = drift_history.get_week_end_times(scan_readings(spark, table))
    past_cutoffs = [cutoff for cutoff in cutoffs if cutoff <= datetime.now(UTC)]
    report_store = drift_history.run_drift_checks(
        spark, table, snapshot, past_cutoffs, reports, snapshot_format
    )
    return report_store.read()


def drift_reports(spark: SparkSession, reports: str) -> DataFrame:
    """List saved drift reports; check-drift writes to the model store's drift_reports folder."""
    return drift_history.DriftReports(spark, reports).read()


def runs(spark: SparkSession, store: str) -> DataFrame:
    """List a store's training and retraining runs with their parameters and metrics."""
    return ModelStore(spark, store).run_history()


def models(spark: SparkSession, store: str) -> DataFrame:
    """List the models in a store."""
    return ModelStore(spark, store).inventory()


def promote(spark: SparkSession, store: str, model: str) -> None:
    """Promote a saved model to active, or roll back to it."""
    ModelStore(spark, store).promote_model(model)


def predict(spark: SparkSession, requests: str, store: str) -> DataFrame:
    """Validate and score a Parquet log of prediction requests."""
    return predict_requests(
        spark.read.schema(REQUESTS_SCHEMA).parquet(requests), ModelStore(spark, store)
    )


def latest_anomalies(spark: SparkSession, table: str, limit: int = 10) -> DataFrame:
    """List the most recent outliers in the readings table."""
    return outliers.latest_anomalies(scan_readings(spark, table), limit)


def outliers_count(
    spark: SparkSession, table: str, time_range: str, now: str = ""
) -> DataFrame:
    """Count outliers in a lookback window (e.g. 5m, 4h, 30d) ending now or at an ISO timestamp."""
    as_of = datetime.fromisoformat(now) if now else datetime.now(UTC)
    return outliers.outliers_count(scan_readings(spark, table), [time_range], as_of)


def backup(
    spark: SparkSession,
    snapshot: str,
    store: str,
    model: str,
    output: str,
    snapshot_format: str = "csv",
) -> None:
    """Rescore a snapshot with a saved model and write it as a CSV backup."""
    model_store = ModelStore(spark, store)
    print(
        backups.rescore_history_to_backup(
            spark, snapshot, model_store, model, output, snapshot_format
        )
    )


def restore(
    spark: SparkSession,
    backup: str,
    table: str,
    quarantine: str,
    name: str = "",
    backup_format: str = "csv",
) -> None:
    """Create the readings table if it does not exist and load a CSV backup into it."""
    backups.restore_backup(spark, backup, table, quarantine, name, backup_format)


def upsert(
    spark: SparkSession, table: str, writes: str, quarantine: str, name: str = ""
) -> None:
    """Upsert a Parquet table of writes into the readings table."""
    writes_df = spark.read.schema(WRITES_SCHEMA).parquet(writes)
    maintenance.apply_writes(
        DailyTable(spark, table).create(name), writes_df, quarantine
    )


def rescore(spark: SparkSession, table: str, store: str, name: str = "") -> None:
    """Rescore the stored readings that the active model has not scored yet."""
    model = ModelStore(spark, store).load_model()
    maintenance.rescore_stale_readings(DailyTable(spark, table).create(name), model)


def compact(spark: SparkSession, table: str, day: date, name: str = "") -> None:
    """Compact the appends and upserts in one daily partition of the readings table."""
    DailyTable(spark, table).create(name).compact([day])


def superseded(spark: SparkSession, table: str) -> None:
    """List the table folders superseded by later writes, for use by a retention job."""
    for folder in DailyTable(spark, table).superseded():
        print(folder)


def rollup(spark: SparkSession, table: str, output: str) -> None:
    """Refresh the hourly rollup of per-station counts and means."""
    maintenance.refresh_hourly_rollup(scan_readings(spark, table), output)


def refresh_dashboard(spark: SparkSession, samples: str, output: str) -> None:
    """Evaluate every dashboard panel over a Parquet table of metric samples."""
    dashboard.dashboard_refresh(
        spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(samples), output
    )


def view_dashboard(
    spark: SparkSession,
    samples: str,
    panels: str,
    choose: Sequence[str] = (),
    start: str = "",
    end: str = "",
    curves: bool = False,
) -> DataFrame:
    """Evaluate panel definitions over metric samples and return summaries or full time series.

    Filter series by pattern, e.g. job=broker-.* topic=alerts. Start and end are ISO timestamps.
    """
    curves_df = views.dashboard_curves(
        spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(samples),
        spark.read.schema(DASHBOARD_PANELS_SCHEMA).parquet(panels),
        _parse_key_value_options(choose),
        *(datetime.fromisoformat(time) if time else None for time in (start, end)),
    )
    return curves_df if curves else views.summarize_curves(curves_df)


def publish(
    spark: SparkSession, table: str, sink: str, options: Sequence[str] = ()
) -> None:
    """Replay stored readings as messages to a sink such as kafka or text."""
    maintenance.publish_readings(
        scan_readings(spark, table), sink, _parse_key_value_options(options)
    )


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    options: Sequence[str] = (),
    store: str = "",
    table: str = "",
    name: str = "",
    baseline: str = "",
    every: str = "",
    partitions: int = 0,
    sink: str = "",
    sink_options: Sequence[str] = (),
) -> None:
    """Run a streaming job on a source such as kafka or parquet.

    The job runs on a trigger interval or until all available data is processed. The baseline is a
    CSV snapshot. Set --partitions to repartition a source with too few partitions. If a sink
    format is given, score-and-store also writes its scored rows to that sink.
    """
    if job not in STREAM_JOBS:
        raise ValueError(f"the streaming jobs are {', '.join(STREAM_JOBS)}")
    job_class, required_inputs, schema = STREAM_JOBS[job]
    inputs = {
        "store": ModelStore(spark, store) if store else None,
        "baseline": read_snapshot(spark, baseline) if baseline else None,
        "table": table or None,
        "name": name,
    }
    for input_name in required_inputs:
        if inputs[input_name] is None:
            raise ValueError(f"{job} needs --{input_name}")
    job_kwargs = {input_name: inputs[input_name] for input_name in required_inputs}
    if sink:
        if job_class is not ScoreAndStore:
            raise ValueError(f"{job} takes no --sink")
        job_kwargs["sink"] = format_sink(sink, _parse_key_value_options(sink_options))

    if schema:
        df = (
            bounded_reader(spark, source, _parse_key_value_options(options))
            .schema(schema)
            .load()
        )
    else:
        df = read_message_stream(spark, source, _parse_key_value_options(options))
    stream_job = job_class(spark, output, **job_kwargs)
    stream_job.start(
        df.repartition(partitions) if partitions else df, every
    ).awaitTermination()


def _parse_key_value_options(options: Sequence[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)
