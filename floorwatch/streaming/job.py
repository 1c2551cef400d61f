"""Base class for checkpointed streaming jobs, and idempotent micro-batch sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from floorwatch.operators.writes import deduplicate_by_key
from floorwatch.sources.folders import Folder, read_parquet
from floorwatch.sources.scratch import scratch_scope

Sink = Callable[[DataFrame, int], None]
BATCHES_PER_SNAPSHOT = 30


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under one `output` directory.

    Restarting with the same directory resumes from the checkpoint. Spark then replays the last
    uncommitted micro-batch, so `process` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '30 seconds', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._process_and_release)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def replay(self, increments: Iterable[DataFrame]) -> DataFrame:
        """Like `run`, but restart the query for each increment of a growing stream."""
        for stream in increments:
            self.start(stream).awaitTermination()
        return self.result()

    def batch_log(self, name: str, schema: str) -> "BatchLog":
        """Return a `BatchLog` sink in a subdirectory of `output`."""
        return BatchLog(Folder(self.spark, f"{self.output}/{name}"), schema)

    def state_log(self, name: str, schema: str, *key: str) -> "StateLog":
        """Return a keyed state table in a subdirectory of `output`."""
        return StateLog(
            self.batch_log(name, schema), self.batch_log(f"{name}-merged", schema), key
        )

    def batch_token(self, batch_id: int) -> str:
        """Return a micro-batch token that is unique across checkpoints. Call within `process`."""
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def _process_and_release(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)


class BatchLog:
    """A Parquet table partitioned by `batch_id`, with exactly-once micro-batch writes."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the columns of `df` listed in the schema, unless the batch already exists."""
        writer = df.selectExpr(*StructType.fromDDL(self.schema).names).write.format(
            "parquet"
        )
        (self.folder / f"batch_id={batch_id}").publish(writer)

    def history(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or those in `batch_ids` that exist, including the `batch_id` column."""
        root = self.folder
        schema = f"batch_id bigint, {self.schema}"
        if batch_ids is None:
            return root.read(schema)
        partitions = (root / f"batch_id={batch_id}" for batch_id in batch_ids)
        paths = [folder.location for folder in partitions if folder.exists()]
        return read_parquet(root.spark, schema, paths, basePath=root.location)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Like `history`, but without the `batch_id` column."""
        return self.history(batch_ids).drop("batch_id")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return (self.folder / f"batch_id={batch_id}").exists()

    def newest(self) -> DataFrame:
        """Read the latest batch, for logs where each batch supersedes the previous one."""
        return self.read(self.folder.numbers("batch_id")[-1:])


class StateLog:
    """A state table with one row per key, stored as a changelog of per-batch upserts.

    Every `BATCHES_PER_SNAPSHOT` batches the changelog is compacted into a snapshot, so reads
    scan a bounded number of partitions regardless of how long the job has run.
    """

    def __init__(self, changes: BatchLog, snapshots: BatchLog, key: Sequence[str]):
        self.changes = changes
        self.snapshots = snapshots
        self.key = list(key)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, unless the batch already exists."""
        self.changes.write(df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.snapshots.write(
                self.read(batch_id).sortWithinPartitions(*self.key), batch_id
            )

    def read(
        self, batch_id: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the state as of `batch_id` (default: latest), optionally filtered to `keys`."""
        if batch_id is None:
            batch_id = max(self.changes.folder.numbers("batch_id"), default=-1)
        snapshot_ids = range(
            BATCHES_PER_SNAPSHOT - 1, batch_id + 1, BATCHES_PER_SNAPSHOT
        )
        latest_snapshot_id = next(
            filter(self.snapshots.has, reversed(snapshot_ids)), -1
        )
        changes_df = self.changes.history(range(latest_snapshot_id + 1, batch_id + 1))
        state_df = self.snapshots.history([latest_snapshot_id]).unionByName(changes_df)
        if keys is not None:
            state_df = state_df.join(
                keys.select(*self.key).distinct(), self.key, "left_semi"
            )
        return deduplicate_by_key(state_df, "batch_id", self.key).drop("batch_id")


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across sinks, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def write_to_sinks(batch: DataFrame, batch_id: int, sinks: Sequence[Sink]) -> None:
    """Write a micro-batch to every sink, caching it so it is read and scored only once."""
    with computed_once(batch):
        for sink in sinks:
            sink(batch, batch_id)


def format_sink(sink_format: str, options: Mapping[str, str]) -> Sink:
    """Create a sink that appends to any Spark data source.

    Delivery is at-least-once: a restart may resend a micro-batch, so the target should be keyed.
    """

    def append_batch(df: DataFrame, batch_id: int) -> None:
        df.write.format(sink_format).options(**options).mode("append").save()

    return append_batch
