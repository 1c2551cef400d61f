"""Streaming jobs that score messages."""

from dataclasses import replace
from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.models.scoring import AnomalyModel, anomaly_scores
from floorwatch.models.store import ModelStore
from floorwatch.operators.drift import ALPHA
from floorwatch.operators.messages import (
    accepted,
    filter_rejected,
    with_record_time,
    get_valid_readings,
    validate_readings,
)
from floorwatch.plans.retraining import DRIFT_CHECK_SCHEMA, retrain_on_drift
from floorwatch.schemas import (
    READING_COLUMNS,
    REJECTED_MESSAGES_SCHEMA,
    STREAMED_READINGS_SCHEMA,
)
from floorwatch.sources.tables import DailyTable
from floorwatch.streaming.job import Sink, StreamJob, computed_once, write_to_sinks


def score_stream(messages: DataFrame, model: AnomalyModel) -> DataFrame:
    """Statelessly parse, validate and score messages; invalid ones get a `reject_reason`."""
    return anomaly_scores(validate_readings(messages), model)


class ScoreAndStore(StreamJob):
    """Scores every valid message with the model active at startup and stores the result.

    `record_time` is the processing time, shared by all rows in a micro-batch, so `msg_offset`
    identifies each row. Invalid messages go to `quarantine` with their reject reason. Scored rows
    are also written to `debug`, partitioned by micro-batch, and to the optional `sink`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: ModelStore,
        table: str | None = None,
        name: str | None = None,
        sink: Sink | None = None,
    ):
        super().__init__(spark, output)
        self.model = store.load_model()
        self.table = DailyTable(spark, table or f"{output}/readings").create(name)
        self.quarantine = self.batch_log("quarantine", REJECTED_MESSAGES_SCHEMA)
        self.debug = self.batch_log("debug", STREAMED_READINGS_SCHEMA)
        self.sink = sink

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_record_time(score_stream(stream, self.model))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_to_sinks(batch, batch_id, [self._set_aside, self._store])

    def result(self) -> DataFrame:
        return self.table.rows().drop("write_id")

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write(filter_rejected(batch), batch_id)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        scored_df = accepted(batch).select("msg_offset", *READING_COLUMNS)
        self.table.append(scored_df, self.batch_token(batch_id))
        self.debug.write(scored_df, batch_id)
        if self.sink:
            self.sink(scored_df, batch_id)


class ModelHotSwap(StreamJob):
    """Scores each valid message with the model that was active at its event time (`sent_at`).

    Promotions and rollbacks are reloaded before every micro-batch. Only the models a batch
    requires are loaded, and they are broadcast to avoid shuffling the messages.
    """

    def __init__(self, spark: SparkSession, output: str, store: ModelStore):
        super().__init__(spark, output)
        self.store = store
        self._load({store.active_model_id()})
        self.scored = self.batch_log(
            "scored",
            "msg_offset bigint, station_id string, model_id string, "
            "anomaly_score double, is_outlier boolean",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_readings(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(
            self.store.schedule().assign(batch, "sent_at")
        ) as assigned_df:
            required_ids = {
                row[0] for row in assigned_df.select("model_id").distinct().collect()
            }
            if not required_ids <= self.model_ids:
                self._load(required_ids)
            self.scored.write(self.models.score(assigned_df), batch_id)

    def result(self) -> DataFrame:
        return self.scored.read()

    def _load(self, model_ids: set[str]) -> None:
        self.model_ids = model_ids
        self.models = replace(
            self.store.load_models(model_ids), rows_of=F.col("model_id").isin
        )


class OutlierWindows(StreamJob):
    """Counts readings and the active model's outliers in sliding event-time windows.

    There is no watermark, so late messages are never dropped. State is one small row per
    window and grows with the time range covered, not with message volume.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: ModelStore,
        length: str = "1 hour",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, output)
        self.model = store.load_model()
        self.window = F.window("sent_at", length, slide)
        self.counts = self.state_log(
            "windows",
            "window_start timestamp, readings bigint, outliers bigint",
            "window_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            accepted(score_stream(stream, self.model))
            .groupBy(self.window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("readings"),
                F.count_if("is_outlier").alias("outliers"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class RetrainLoop(StreamJob):
    """Scores messages and checks each group of `check_every` micro-batches for drift.

    On drift, it retrains on those batches and promotes the new model for the next micro-batch.
    The baseline is the active model's training data, falling back to `baseline` if none was saved.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: ModelStore,
        baseline: DataFrame,
        check_every: int = 60,
        alpha: float = ALPHA,
    ):
        super().__init__(spark, output)
        self.store = store
        self.model = store.load_model()
        self.baseline = baseline
        self.check_every = check_every
        self.alpha = alpha
        self.scored = self.batch_log(
            "scored", f"{STREAMED_READINGS_SCHEMA}, anomaly_score double"
        )
        self.checks = self.batch_log("checks", DRIFT_CHECK_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_record_time(get_valid_readings(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        active_model_id = self.store.active_model_id()
        if active_model_id != self.model.model_id:
            self.model = self.store.load_model(active_model_id)
        self.scored.write(anomaly_scores(batch, self.model), batch_id)
        if (batch_id + 1) % self.check_every == 0:
            self._check(batch_id)

    def result(self) -> DataFrame:
        """Return each micro-batch's scoring model, counts, and drift check result, if any."""
        batch_counts_df = (
            self.scored.history()
            .groupBy("batch_id", "model_id")
            .agg(
                F.count("*").alias("readings"),
                F.count_if("is_outlier").alias("outliers"),
            )
        )
        checks_df = self.checks.history().selectExpr(
            "batch_id", "status", "drifted_features", "model_id AS next_model_id"
        )
        return batch_counts_df.join(checks_df, "batch_id", "left")

    def _check(self, batch_id: int) -> None:
        # Replays must be idempotent even if the new model was promoted before the job stopped, so
        # use the baseline of the model in the stored rows and derive the new ID from the batch.
        recent_df = self.scored.read(
            range(batch_id + 1 - self.check_every, batch_id + 1)
        )
        scoring_model_id = recent_df.agg(F.max_by("model_id", "record_time")).first()[0]
        baseline = self.store.training_rows(scoring_model_id or self.model.model_id)
        drift_check = retrain_on_drift(
            self.baseline if baseline is None else baseline,
            recent_df,
            self.store,
            self.alpha,
            row_id=["msg_offset"],
            settings=self.model.settings,
            model_id=uuid5(NAMESPACE_OID, self.batch_token(batch_id)).hex,
        )
        self.checks.write(drift_check.to_frame(self.spark), batch_id)
