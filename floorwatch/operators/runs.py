"""Runs of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.clock import DAY, MINUTE, floor_time, seconds_between
from floorwatch.operators.balance import estimate_task_count


def find_runs(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    state: Column,
    max_gap: float | None = None,
    keep: str = "true",
) -> DataFrame:
    """Find runs of consecutive rows with the same `state` in each group.

    Timestamps must be unique within a group. See `merge_runs`.
    """
    intervals = df.select(
        *by,
        state.alias("state"),
        F.col(time_col).alias("started_at"),
        F.col(time_col).alias("ended_at"),
        F.lit(1).alias("length"),
    )
    return merge_runs(intervals, by, max_gap, keep, periods=(MINUTE, DAY))


def merge_runs(
    pieces: DataFrame,
    by: Sequence[str],
    max_gap: float | None = None,
    keep: str = "true",
    periods: Sequence[int] = (DAY,),
    tasks: int | None = None,
) -> DataFrame:
    """Merge adjacent intervals with the same state that are at most `max_gap` seconds apart.

    The input intervals (`pieces`) and output runs have `state`, `started_at`, `ended_at` and
    `length`. Runs also have `next_at`, the start of the group's next run, and are filtered by the
    SQL predicate `keep`. Intervals are merged within progressively longer `periods`. Only the
    first and last run of a period can merge across periods, so no single task processes an entire
    skewed group.

    The number of `tasks` scales with the input to keep task size bounded. If it is not given, it
    is estimated by counting the input rows.
    """
    tasks = tasks or estimate_task_count(pieces)
    group = ["_period", "_finished", *by]
    is_finished = F.col("_finished")
    null_timestamp = F.lit(None).cast("timestamp")
    runs = pieces.withColumns({"_finished": F.lit(False), "next_at": null_timestamp})
    for period in (
        *(floor_time("started_at", duration) for duration in periods),
        null_timestamp,
    ):
        runs = (
            runs.withColumn(
                "_period", F.when(is_finished, F.col("started_at")).otherwise(period)
            )
            # Omit `_finished`: it starts as a constant, and a constant key adds a second shuffle.
            .repartition(tasks, "_period", *by)
            .transform(_merge_runs_in_group, group, max_gap)
            .withColumn(
                "_finished", is_finished | F.expr("_before > 0 AND next_at IS NOT NULL")
            )
            .filter(~is_finished | F.expr(keep))
        )
    return runs.filter(keep).drop("_period", "_finished", "_before")


def _merge_runs_in_group(
    pieces: DataFrame, group: Sequence[str], max_gap: float | None
) -> DataFrame:
    """Collapse each run into its last row, in a single pass over the sorted intervals.

    Grouping by run would hold nearly every interval in a hash table when states change often.
    """
    window = Window.partitionBy(*group).orderBy("started_at")
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An interval with `next_at` already set is a finished run.
    continues_run = F.lag("next_at").over(window).isNull()
    continues_run &= F.lag("state").over(window) == F.col("state")
    if max_gap is not None:
        continues_run &= (
            seconds_between(F.lag("ended_at").over(window), "started_at") <= max_gap
        )
    flagged_df = pieces.withColumns(
        {
            "_opens": ~continues_run.eqNullSafe(True),
            "_earliest": F.lag("started_at").over(window).isNull(),
            "_through": F.sum("length").over(running_frame),
            "next_at": F.coalesce("next_at", F.lead("started_at").over(window)),
        }
    )
    starts_run = F.col("_opens")
    start = F.col("started_at")
    return (
        flagged_df.select(
            *group,
            "state",
            # Intervals with a null timestamp sort first and set neither a run's start nor `next_at`.
            F.max(F.when(starts_run | F.col("_earliest"), start))
            .over(running_frame)
            .alias("_start"),
            "ended_at",
            "_through",
            F.max(F.when(starts_run, F.expr("_through - length")))
            .over(running_frame)
            .alias("_before"),
            F.when(start.isNotNull(), F.col("next_at")).alias("next_at"),
            F.lead(starts_run, default=True).over(window).alias("_closes"),
        )
        .filter("_closes")
        .select(
            *group,
            "state",
            F.col("_start").alias("started_at"),
            "ended_at",
            F.expr("_through - _before").alias("length"),
            "next_at",
            "_before",
        )
    )
