"""Queries that run a streaming job over a whole table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models.store import ModelStore
from floorwatch.operators.balance import spread
from floorwatch.queries.inputs import read_training_snapshot
from floorwatch.queries.outliers import LATEST_ANOMALIES_SQL
from floorwatch.queries.series import SERIES_VIEWS
from floorwatch.sources.dataset import read_table, stream_table
from floorwatch.sources.scratch import create_scratch_folder
from floorwatch.sources.topics import replay_in_order
from floorwatch.streaming.ingest import (
    DeduplicateReadings,
    IngestQuality,
    UpsertReadings,
)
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


def stream_score_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message and store it with its prediction, model id and processing time."""
    job = ScoreAndStore(
        spark, create_scratch_folder(spark, "scoring"), ModelStore(spark, data_dir)
    )
    return job.run(_stream_messages(spark, data_dir))


def stream_model_hot_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with the model that was active when it was sent."""
    job = ModelHotSwap(
        spark, create_scratch_folder(spark, "hot-swap"), ModelStore(spark, data_dir)
    )
    return job.run(_stream_messages(spark, data_dir))


def stream_outlier_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and outliers in one-hour windows sliding every five minutes."""
    job = OutlierWindows(
        spark, create_scratch_folder(spark, "windows"), ModelStore(spark, data_dir)
    )
    return job.run(_stream_messages(spark, data_dir))


def stream_retrain_loop(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the topic in batches by offset range, with a drift check and retraining after each."""
    scratch_dir = create_scratch_folder(spark, "retrain-loop")
    store = ModelStore(spark, f"{scratch_dir}/models", base=data_dir)
    job = RetrainLoop(
        spark,
        scratch_dir,
        store,
        read_training_snapshot(spark, data_dir),
        check_every=1,
    )
    messages_df = read_table(spark, data_dir, "sensor_messages")
    return job.replay(replay_in_order(spread(messages_df), at_least=batches))


def stream_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined messages by day and outcome."""
    return IngestQuality(spark, create_scratch_folder(spark, "ingest")).run(
        _stream_messages(spark, data_dir)
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that producers sent more than once."""
    return DeduplicateReadings(spark, create_scratch_folder(spark, "resends")).run(
        _stream_messages(spark, data_dir)
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's reading count, last message, and running mean and dispersion by feature."""
    return StationStatus(spark, create_scratch_folder(spark, "status")).run(
        _stream_messages(spark, data_dir)
    )


def stream_trailing_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming reading with the weighted mean of its station's previous 300 readings."""
    job = TrailingResiduals(spark, create_scratch_folder(spark, "residuals"))
    return job.replay(
        replay_in_order(spread(read_table(spark, data_dir, "sensor_messages")))
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the message stream's drift from the training snapshot, per day and feature."""
    job = DriftMonitor(
        spark,
        create_scratch_folder(spark, "drift-monitor"),
        read_training_snapshot(spark, data_dir),
    )
    return job.run(_stream_messages(spark, data_dir))


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream with late and duplicate writes into a keyed table and return its rows."""
    job = UpsertReadings(spark, create_scratch_folder(spark, "upserts"))
    return job.run(stream_table(spark, data_dir, "reading_writes"))


STREAM_UPSERT_READINGS_SQL = """
SELECT * EXCLUDE (write_id), write_id FROM reading_writes
WHERE station_id <> '' AND record_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, record_time ORDER BY write_id DESC) = 1
"""


def stream_latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest outliers after streaming all scored readings."""
    job = LatestAnomaliesBoard(spark, create_scratch_folder(spark, "board"))
    return job.run(stream_table(spark, data_dir, "scored_readings"))


STREAM_LATEST_ANOMALIES_SQL = LATEST_ANOMALIES_SQL


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and byte rates by cluster and minute, handling late and duplicate samples."""
    job = CounterRates(spark, create_scratch_folder(spark, "rates"))
    return job.run(stream_table(spark, data_dir, "metric_samples"))


STREAM_COUNTER_RATES_SQL = f"""{SERIES_VIEWS}
SELECT metric, job, step_time, count(*) AS series_count, sum(rate) AS per_second FROM rates
WHERE minutes = 1 AND topic = ''
  AND metric IN ('messages_in_total', 'bytes_in_total', 'bytes_out_total')
GROUP BY ALL
"""


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    static_df = read_table(spark, data_dir, "sensor_messages")
    return spread(stream_table(spark, data_dir, "sensor_messages"), like=static_df)
