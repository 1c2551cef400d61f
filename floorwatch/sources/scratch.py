"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from floorwatch.sources.folders import Folder, TemporaryFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, kept until its scope or the application ends."""
    folder = TemporaryFolder(
        Folder(spark, _shared_root(spark)), f"floorwatch-{purpose}"
    )
    folder.create()
    if scope := _scope.get():
        scope.enter_context(folder)
    else:
        folder.remove_at_exit()
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch storage and read them back, truncating their lineage."""
    location = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_observed(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the named aggregates observed during the write."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics), purpose), observation.get


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at the next garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
