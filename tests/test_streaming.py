"""Tests for streaming jobs, both in a single run and across micro-batches with crash recovery."""

import os
import random
from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from floorwatch.models.store import ModelNotFoundError, ModelStore
from floorwatch.operators.trailing import PRIORS
from floorwatch.queries import streams
from floorwatch.schemas import FEATURES, MESSAGES_SCHEMA, METRIC_SAMPLES_SCHEMA
from floorwatch.sources.dataset import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from floorwatch.sources.folders import Folder
from floorwatch.sources.local import create_local_dataframe
from floorwatch.sources.topics import read_message_stream, replay_in_order
from floorwatch.streaming.ingest import (
    DeduplicateReadings,
    IngestQuality,
    UpsertReadings,
)
from floorwatch.streaming.job import BatchLog, StateLog, format_sink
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
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    load,
    select_columns,
    make_reading,
    create_readings_df,
    rows_of,
    generate_normal_readings,
)


def inject_crash_after_batch(job, crash_batch_id: int):
    """Make the job fail after writing the given batch, but before Spark commits it."""
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise RuntimeError("made-up crash")

    job.process = process_then_crash
    return job


@pytest.fixture
def rough_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job over a table in three micro-batches, replaying the second after a crash."""
    monkeypatch.setattr("floorwatch.streaming.job.BATCHES_PER_SNAPSHOT", 2)

    def run_with_restart(job_class, *args, source="sensor_messages", **kwargs):
        table = pq.read_table(table_path(awkward_dir, source))
        if source == "sensor_messages":
            table = table.sort_by("msg_offset")
        (tmp_path / "in").mkdir()
        for file_number, row_indices in enumerate(
            np.array_split(range(len(table)), 3), start=1
        ):
            pq.write_table(
                table.take(row_indices), tmp_path / f"in/{file_number}.parquet"
            )
            os.utime(tmp_path / f"in/{file_number}.parquet", (file_number, file_number))
        reader = spark.readStream.schema(TABLE_SCHEMAS[source]).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.parquet(f"{tmp_path}/in")
        output_dir = f"{tmp_path}/out"

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            inject_crash_after_batch(
                job_class(spark, output_dir, *args, **kwargs), 1
            ).run(stream_df)
        restarted_job = job_class(spark, output_dir, *args, **kwargs)
        restarted_job.run(stream_df)
        return restarted_job

    return run_with_restart


@pytest.fixture
def send(spark, tmp_path):
    """Append readings to a file-backed topic and return a streaming DataFrame over it."""
    offset_counter = iter(range(10**6))

    def publish_readings(readings):
        payloads = (
            repr(payload).encode()
            for payload in select_columns(readings, "station_id", *FEATURES)
        )
        messages = [
            {
                "msg_offset": next(offset_counter),
                "sent_at": row["record_time"],
                "value": payload,
            }
            for row, payload in zip(readings, payloads)
        ]
        create_local_dataframe(spark, messages, MESSAGES_SCHEMA).write.mode(
            "append"
        ).parquet(f"{tmp_path}/topic")
        return read_message_stream(spark, "parquet", {"path": f"{tmp_path}/topic"})

    return publish_readings


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return ModelStore(spark, f"{tmp_path}/models", base=awkward_dir)


def load_valid_messages(data_dir) -> list[dict]:
    messages = naive.filter_valid_messages(load(data_dir, "sensor_messages"))
    return sorted(messages, key=itemgetter("msg_offset"))


def offsets(df) -> list[int]:
    return sorted(row["msg_offset"] for row in df.collect())


def assert_matches(result_df, expected) -> None:
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_score_and_store(spark, sample_dir, awkward_dir, rough_run, store, tmp_path):
    def assert_scores_match(result_df, data_dir):
        scored_rows = naive.SavedModels(data_dir).judge(load_valid_messages(data_dir))
        assert_matches(
            result_df.filter("record_time IS NOT NULL").drop("record_time"), scored_rows
        )

    assert_scores_match(streams.stream_score_and_store(spark, sample_dir), sample_dir)
    job = rough_run(
        ScoreAndStore, store, sink=format_sink("json", {"path": f"{tmp_path}/copy"})
    )
    assert_scores_match(job.result(), awkward_dir)
    assert job.result().select("record_time").distinct().count() == 3
    assert_same_rows(job.debug.read(), rows_of(job.result()))
    assert offsets(spark.read.json(f"{tmp_path}/copy").distinct()) == offsets(
        job.result()
    )
    input_offsets = offsets(read_table(spark, awkward_dir, "sensor_messages"))
    assert (
        sorted(offsets(job.result()) + offsets(job.quarantine.read())) == input_offsets
    )


def test_scoring_job_raises_without_model(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        ScoreAndStore(spark, f"{tmp_path}/out", ModelStore(spark, f"{tmp_path}/models"))


def test_hot_swap_uses_model_active_at_send_time(
    spark, sample_dir, awkward_dir, rough_run, store
):
    def compute_expected(data_dir):
        models = naive.SavedModels(data_dir)
        return models.judge(
            load_valid_messages(data_dir), lambda row: models.in_service(row["sent_at"])
        )

    assert_matches(
        streams.stream_model_hot_swap(spark, sample_dir), compute_expected(sample_dir)
    )
    assert_matches(
        rough_run(ModelHotSwap, store).result(), compute_expected(awkward_dir)
    )


def test_hot_swap_picks_up_promotion_while_running(spark, store, send, tmp_path):
    job = ModelHotSwap(spark, f"{tmp_path}/out", store)
    query = job.start(
        send([make_reading("before", at(days=5))]), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        store.promote_model("007", at(days=4))
        send([make_reading("after", at(days=5)), make_reading("late", at(days=3))])
        query.processAllAvailable()
    finally:
        query.stop()
    model_id_by_station = dict(job.result().select("station_id", "model_id").collect())
    assert model_id_by_station == {"before": "c", "after": "007", "late": "c"}


def test_outlier_windows(spark, sample_dir, awkward_dir, rough_run, store):
    def compute_expected(data_dir):
        slide = timedelta(minutes=5)
        windows = defaultdict(list)
        for row in naive.SavedModels(data_dir).judge(load_valid_messages(data_dir)):
            for lag in range(12):
                window_start = at() + ((row["sent_at"] - at()) // slide - lag) * slide
                windows[window_start].append(row["is_outlier"])
        return [
            dict(window_start=t, readings=len(v), outliers=sum(v))
            for t, v in windows.items()
        ]

    assert_matches(
        streams.stream_outlier_windows(spark, sample_dir), compute_expected(sample_dir)
    )
    assert_matches(
        rough_run(OutlierWindows, store).result(), compute_expected(awkward_dir)
    )


def test_ingest_quality(spark, sample_dir, awkward_dir, rough_run):
    def compute_expected(data_dir):
        validated_messages = naive.validate_messages(load(data_dir, "sensor_messages"))
        groups = naive.group_by(
            validated_messages, lambda m: (naive.day_of(m, "sent_at"), m["fault"])
        )
        return [
            dict(sent_date=day, outcome=fault or "valid", messages=len(rows))
            | {"first_offset": min(row["msg_offset"] for row in rows)}
            for (day, fault), rows in groups.items()
        ]

    assert_matches(
        streams.stream_ingest_quality(spark, sample_dir), compute_expected(sample_dir)
    )
    job = rough_run(IngestQuality)
    assert_matches(job.result(), compute_expected(awkward_dir))
    assert_matches(job.accepted.read(), load_valid_messages(awkward_dir))
    input_offsets = offsets(read_table(spark, awkward_dir, "sensor_messages"))
    assert (
        sorted(offsets(job.accepted.read()) + offsets(job.quarantine.read()))
        == input_offsets
    )


def test_deduplicate_readings(spark, sample_dir, awkward_dir, rough_run):
    def assert_deduplicated(result_df, data_dir):
        dedup_key = itemgetter("station_id", "sent_at", *FEATURES)
        messages_by_key = naive.group_by(load_valid_messages(data_dir), dedup_key)
        for row in rows_of(result_df):
            assert row["msg_offset"] in [
                msg["msg_offset"] for msg in messages_by_key.pop(dedup_key(row))
            ]
        assert not messages_by_key

    assert_deduplicated(streams.stream_drop_resends(spark, sample_dir), sample_dir)
    assert_deduplicated(rough_run(DeduplicateReadings).result(), awkward_dir)


def test_deduplication_keeps_late_arriving_first_occurrence(spark, send, tmp_path):
    job = DeduplicateReadings(spark, f"{tmp_path}/out")
    job.run(send([make_reading("a", at())]))
    deduplicated_df = job.run(
        send([make_reading("a", at()), make_reading("b", at(days=-9000))])
    )
    assert sorted(row["station_id"] for row in deduplicated_df.collect()) == ["a", "b"]


def test_station_status(spark, sample_dir, awkward_dir, rough_run):
    def compute_expected(data_dir):
        for station, rows in naive.group_by(
            load_valid_messages(data_dir), naive.station_of
        ).items():
            latest_row = max(rows, key=itemgetter("sent_at", "msg_offset"))
            for feature in FEATURES:
                yield {
                    "station_id": station,
                    "feature": feature,
                    "readings": len(rows),
                    "last_seen": latest_row["sent_at"],
                    "latest_value": latest_row[feature],
                    "mean": np.mean(naive.values(rows, feature)),
                    "deviation": np.std(naive.values(rows, feature)),
                }

    assert_matches(
        streams.stream_station_status(spark, sample_dir), compute_expected(sample_dir)
    )
    assert_matches(rough_run(StationStatus).result(), compute_expected(awkward_dir))


def test_trailing_residuals(spark, sample_dir, awkward_dir, rough_run):
    def compute_expected(data_dir, window_size):
        histories = defaultdict(list)
        for row in load_valid_messages(data_dir):
            for feature, prior in PRIORS.items():
                history = histories[row["station_id"], feature]
                mean = naive.trailing_mean(history, prior, window_size)
                row[f"{feature}_residual"] = row[feature] - mean
                history.append(row[feature])
            yield row

    assert_matches(
        streams.stream_trailing_residuals(spark, sample_dir),
        compute_expected(sample_dir, 300),
    )
    assert_matches(
        rough_run(TrailingResiduals, keep=40).result(),
        compute_expected(awkward_dir, 40),
    )


def test_new_message_rewrites_history_only_for_its_station(spark, send, tmp_path):
    job = TrailingResiduals(spark, f"{tmp_path}/out")
    job.run(send([make_reading(station, at(), 10.0) for station in "abc"]))
    job.run(send([make_reading("b", at(1), 11.0)]))
    assert [row["station_id"] for row in job.histories.changes.read([1]).collect()] == [
        "b"
    ]
    assert job.residuals.read([1]).first()["humidity_residual"] == 1


def test_late_sample_rereads_only_batches_for_its_minute(spark, tmp_path):
    def create_samples_df(*seconds):
        rows = [
            dict(metric="bytes_in_total", labels={}, ts=at(s), value=s**2)
            for s in seconds
        ]
        return create_local_dataframe(spark, rows, METRIC_SAMPLES_SCHEMA)

    job = CounterRates(spark, str(tmp_path))
    job.process(create_samples_df(10, 20), 0)
    job.process(create_samples_df(70, 80), 1)
    # Corrupt the other minute's samples so that any attempt to read them fails.
    for path in tmp_path.glob("samples/batch_id=1/*.parquet"):
        path.write_bytes(b"not parquet")
    job.process(create_samples_df(30), 2)
    assert sorted(row["per_second"] for row in job.result().collect()) == [40, 150]


def test_state_is_read_from_latest_snapshot_and_subsequent_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("floorwatch.streaming.job.BATCHES_PER_SNAPSHOT", 2)
    batch_logs = (
        BatchLog(Folder(spark, tmp_path / name), "key string, n int") for name in "cs"
    )
    state = StateLog(*batch_logs, ["key"])
    for batch_id, key in enumerate("abcba"):
        state.write(spark.sql(f"SELECT '{key}' AS key, {batch_id} AS n"), batch_id)

    assert dict(state.read().collect()) == {"a": 4, "b": 3, "c": 2}
    assert dict(state.read(2).collect()) == {"a": 0, "b": 1, "c": 2}
    scanned_partitions = {
        tuple(path.split("/")[-3:-1]) for path in state.read().inputFiles()
    }
    assert scanned_partitions == {("s", "batch_id=3"), ("c", "batch_id=4")}


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "sensor_messages")
    messages_df.repartition(3).write.parquet(
        table_path(str(tmp_path), "sensor_messages")
    )
    size_limited_job, replay_job = (
        IngestQuality(spark, f"{tmp_path}/{name}") for name in "ab"
    )

    size_limited_job.run(
        stream_table(spark, str(tmp_path), "sensor_messages", batch_bytes=1)
    )
    replay_job.replay(
        replay_in_order(messages_df, batch_rows=messages_df.count() // 3 + 1)
    )

    expected = [row["msg_offset"] for row in load_valid_messages(awkward_dir)]
    for job in (size_limited_job, replay_job):
        assert job.accepted.folder.numbers("batch_id") == [0, 1, 2]
    assert offsets(size_limited_job.accepted.read()) == expected
    assert (
        sum((offsets(replay_job.accepted.read([n])) for n in range(3)), []) == expected
    )


def test_drift_monitor(spark, sample_dir, awkward_dir, rough_run):
    def assert_drift_matches(result_df, data_dir):
        baseline_rows = load(data_dir, "training_snapshot")
        rows_by_day = naive.group_by(
            load_valid_messages(data_dir), lambda row: naive.day_of(row, "sent_at")
        )
        expected = [
            naive.distances(
                naive.values(baseline_rows, feature), naive.values(rows, feature)
            )
            | {"sent_date": day, "feature": feature}
            for day, rows in rows_by_day.items()
            for feature in FEATURES
        ]
        assert_same_rows(
            result_df, select_columns(expected, *result_df.columns), tolerance=0.005
        )

    assert_drift_matches(streams.stream_drift_monitor(spark, sample_dir), sample_dir)
    baseline_df = read_table(spark, awkward_dir, "training_snapshot")
    assert_drift_matches(rough_run(DriftMonitor, baseline_df).result(), awkward_dir)


def test_new_message_rewrites_histograms_only_for_its_day(spark, send, tmp_path):
    baseline_df = create_readings_df(
        spark, generate_normal_readings(random.Random(1), 50)
    )
    job = DriftMonitor(spark, f"{tmp_path}/out", baseline_df)
    job.run(send([make_reading("a", at(days=day)) for day in range(3)]))
    report_df = job.run(send([make_reading("a", at(1, days=1), 70.0)])).filter(
        "feature = 'humidity'"
    )

    rewritten_dates = [
        row["sent_date"] for row in job.histograms.changes.read([1]).collect()
    ]
    assert rewritten_dates == [at(days=1).date()] * len(FEATURES)
    assert [row["current_count"] for row in sorted(report_df.collect())] == [1, 2, 1]


@pytest.mark.parametrize(
    ("job_class", "source", "in_one_batch"),
    [
        (UpsertReadings, "reading_writes", streams.stream_upsert_readings),
        (LatestAnomaliesBoard, "scored_readings", streams.stream_latest_anomalies),
        (CounterRates, "metric_samples", streams.stream_counter_rates),
    ],
)
def test_result_is_independent_of_batching(
    spark, awkward_dir, rough_run, job_class, source, in_one_batch
):
    result_df = rough_run(job_class, source=source).result()
    assert_same_rows(result_df, rows_of(in_one_batch(spark, awkward_dir)))


def test_retrain_loop_retrains_once_per_drift_despite_crash(
    spark, store, send, tmp_path
):
    rng = random.Random(11)
    baseline_df = create_readings_df(spark, generate_normal_readings(rng, 300))

    def create_job():
        return RetrainLoop(
            spark, f"{tmp_path}/out", store, baseline_df, check_every=1, alpha=1e-4
        )

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_after_batch(create_job(), 0).run(
            send(generate_normal_readings(rng, 300, warmer=8))
        )
    first_batch, second_batch = sorted(
        create_job().run(send(generate_normal_readings(rng, 300, warmer=8))).collect()
    )

    assert (first_batch["model_id"], first_batch["drifted_features"]) == (
        "c",
        "temperature",
    )
    assert (first_batch["status"], second_batch["status"]) == ("retrained", "no_drift")
    assert (
        first_batch["next_model_id"]
        == second_batch["model_id"]
        == store.active_model_id()
    )
    assert store.previous_model_id() == "c"
    assert second_batch["outliers"] < first_batch["outliers"] / 3


def test_retrain_loop_replay_scores_every_message_and_is_deterministic(
    spark, awkward_dir
):
    runs = (
        streams.stream_retrain_loop(spark, awkward_dir, batches=2) for _ in range(2)
    )
    first_run, second_run = (sorted(run.collect()) for run in runs)
    scored_rows = naive.SavedModels(awkward_dir).judge(load_valid_messages(awkward_dir))

    get_outcome = itemgetter(
        "batch_id", "readings", "outliers", "status", "drifted_features"
    )
    assert list(map(get_outcome, first_run)) == list(map(get_outcome, second_run))
    assert sum(batch["readings"] for batch in first_run) == len(scored_rows)
    assert first_run[0]["outliers"] == sum(
        row["is_outlier"] for row in scored_rows[: first_run[0]["readings"]]
    )
    assert (
        first_run[0]["next_model_id"]
        == first_run[1]["model_id"]
        != first_run[0]["model_id"]
    )
