"""Exact Kolmogorov-Smirnov (KS) and Wasserstein distances between baseline and current samples.

Inputs have one row per `feature` and finite `value`. Outputs have `baseline_count`,
`current_count`, `ks_statistic` (the maximum gap between the two empirical CDFs, or ECDFs) and
`wasserstein_distance` (the area between them). Duplicate values are aggregated before any shuffle
and the ECDFs are accumulated per value range, so no task processes an entire feature or group.

Let F be the baseline ECDF and G the current ECDF. The area is the sum of gap times width. Summation
by parts rewrites it as the sum of value times change in gap, which does not need adjacent rows.

A range's totals bound F - G within that range. Its values are sorted only if it may contain the
maximum gap or, when the area is requested, a sign change. All other ranges are resolved from their
totals and flagged as `settled`. The fraction of unresolved ranges shrinks as the samples grow.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorwatch.operators.balance import (
    ROWS_PER_SHARD,
    broadcast_if_small,
    fits_broadcast,
)
from floorwatch.operators.ordering import (
    MAX_RANGES,
    RANGE,
    ROWS_PER_RANGE,
    range_totals,
    with_running_totals,
    with_range_id,
)
from floorwatch.sources.scratch import materialize, materialize_observed

SIDES = ("baseline", "current")
RANGE_KEY_COLUMNS = [RANGE, "period", "feature"]
# Shared ranges must be fine-grained because each unresolved range is sorted once per comparison.
MIN_SHARED_RANGES = 1000
REPLICATED_ROWS_PER_TASK = 100_000


def pool_samples(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union the two samples, adding 0/1 indicator columns `baseline` and `current`."""
    return baseline.selectExpr("*", "1 AS baseline", "0 AS current").unionByName(
        current.selectExpr("*", "0 AS baseline", "1 AS current"),
        allowMissingColumns=True,
    )


def paired_distances(pooled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute distances per feature and `by` group, comparing each group with its own baseline.

    Distances are null if either sample is empty.
    """
    group_keys = [*by, "feature"]
    bucketed = with_range_id(pooled, ["value"], by, store_sample=True)
    ranges = materialize(
        _compute_range_bounds(bucketed, group_keys, area=True), "value-ranges"
    )
    unresolved = ranges.filter("NOT settled")
    # Without grouping there is at most one row per feature and range, and the range count is capped.
    if not by or fits_broadcast(unresolved):
        bucketed = bucketed.join(
            F.broadcast(unresolved), [RANGE, *group_keys], "left_semi"
        )
    return _distances_from_ranges(
        sum_counts_by_value(bucketed, group_keys), ranges, unresolved, group_keys
    )


class PeriodSamples:
    """Values pre-aggregated by `period` for reuse across any number of period comparisons.

    A period, such as the baseline, may appear in many comparisons. Only its range totals and its
    distinct values in unresolved ranges are replicated for each one.
    """

    def __init__(self, values: DataFrame):
        self._values = with_range_id(
            values, ["value"], at_least=MIN_SHARED_RANGES, store_sample=True
        )
        range_stats = self._values.groupBy(*RANGE_KEY_COLUMNS).agg(
            F.count("*"), F.avg("value")
        )
        self._cells, metrics = materialize_observed(
            range_stats.toDF(*RANGE_KEY_COLUMNS, "held", "value"),
            "period-ranges",
            held=F.zeroifnull(F.sum("held")),
        )
        self._range_size = max(ROWS_PER_RANGE, metrics["held"] // MAX_RANGES)

    def periods(self) -> list:
        """Return the sorted non-empty periods. Calendar periods are few enough to collect."""
        return sorted(
            row[0] for row in self._cells.select("period").distinct().collect()
        )

    def distances(
        self, roles: DataFrame, by: str, area: bool = True, within: Column | None = None
    ) -> DataFrame:
        """Compute distances per feature and comparison; they are null if either sample is empty.

        `roles` has one row per comparison key `by` and `period`, with 0/1 indicators `baseline` and
        `current`. `within` is an optional predicate that limits the scan to those periods.
        """
        group_keys = [by, "feature"]
        counts = {side: F.col(side) * F.col("held") for side in SIDES}
        roles = broadcast_if_small(roles)
        summary = self._cells.join(roles, "period").withColumns(counts)
        ranges, num_tasks, max_range_rows = self._store_ranges(
            _compute_range_bounds(summary, group_keys, area), by
        )
        unresolved = ranges.filter("NOT settled")
        required_ranges = unresolved.select(RANGE, *group_keys).join(roles, by)
        values = self._values if within is None else self._values.filter(within)
        if can_broadcast := fits_broadcast(required_ranges):
            required_ranges = F.broadcast(required_ranges)
            unresolved = F.broadcast(unresolved)
            values = values.join(required_ranges, RANGE_KEY_COLUMNS, "left_semi")
        values = values.withColumn("held", F.lit(1))
        value_counts = sum_counts_by_value(values, ["period", "feature"], ["held"])
        # Replicate rows after the shuffle, unless a single range's fan-out would overload a task.
        if can_broadcast and max_range_rows <= ROWS_PER_SHARD:
            replicated = value_counts.repartition(num_tasks, RANGE, "feature").join(
                required_ranges, RANGE_KEY_COLUMNS
            )
        else:
            replicated = value_counts.join(
                required_ranges, RANGE_KEY_COLUMNS
            ).repartition(num_tasks, RANGE, *group_keys)
        distances = _distances_from_ranges(
            replicated.withColumns(counts), ranges, unresolved, group_keys, ties=True
        )
        return distances if area else distances.drop("wasserstein_distance")

    def _store_ranges(self, ranges: DataFrame, by: str) -> tuple[DataFrame, int, int]:
        """Materialize the ranges and estimate the task count and max replicated rows per range."""
        # A range only exceeds the target size due to duplicates, which are replicated as one row.
        replicated_rows = F.when(F.col("settled"), 0).otherwise(
            F.least("held", F.lit(self._range_size))
        )
        materialized, metrics = materialize_observed(
            ranges,
            "value-ranges",
            total=F.zeroifnull(F.sum(replicated_rows)),
            largest=F.zeroifnull(F.max(replicated_rows)) * F.size(F.collect_set(by)),
        )
        parallelism = ranges.sparkSession.sparkContext.defaultParallelism
        return (
            materialized,
            max(parallelism, math.ceil(metrics["total"] / REPLICATED_ROWS_PER_TASK)),
            metrics["largest"],
        )


def summarize_ecdf_steps(ecdf_steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute distances from distinct values with each sample's count, running count and total."""
    return _aggregate_distances(_with_gap_and_area(ecdf_steps), group_keys)


def sum_counts_by_value(
    bucketed: DataFrame, group_keys: Sequence[str], count_columns: Sequence[str] = SIDES
) -> DataFrame:
    """Sum `count_columns` per group and distinct value."""
    return bucketed.groupBy(RANGE, *group_keys, "value").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _distances_from_ranges(
    values: DataFrame,
    ranges: DataFrame,
    unresolved: DataFrame,
    group_keys: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    """Compute distances from the totals of resolved ranges and the sorted values of the rest.

    Set `ties` if a group may contain multiple rows with the same value.
    """
    ecdf_steps = with_running_totals(values, SIDES, ["value"], group_keys, unresolved)
    window = Window.partitionBy(RANGE, *group_keys).orderBy("value") if ties else None
    partials = _with_gap_and_area(ecdf_steps, window)
    return _aggregate_distances(
        partials.unionByName(ranges.filter("settled"), allowMissingColumns=True),
        group_keys,
    )


def _ecdf_difference(baseline_count: str, current_count: str) -> Column:
    """Return F - G at the given cumulative counts, or null if either sample is empty."""
    return F.expr(
        f"try_divide({baseline_count}, baseline_total) - try_divide({current_count}, current_total)"
    )


def _compute_range_bounds(
    bucketed: DataFrame, group_keys: Sequence[str], area: bool
) -> DataFrame:
    """Compute each range's totals and `settled` flag, plus `gap` and `area` for resolved ranges."""
    weighted_values = {f"{side}_mass": F.col(side) * F.col("value") for side in SIDES}
    end_gap = F.abs(
        _ecdf_difference("baseline_before + baseline", "current_before + current")
    )
    lower_bound = _ecdf_difference("baseline_before", "current_before + current")
    upper_bound = _ecdf_difference("baseline_before + baseline", "current_before")
    is_unresolved = F.greatest(upper_bound, -lower_bound) > F.max(end_gap).over(
        Window.partitionBy(*group_keys)
    )
    if area:
        is_unresolved |= (lower_bound < 0) & (upper_bound > 0)
    return range_totals(
        bucketed.withColumns(weighted_values), [*SIDES, *weighted_values], group_keys
    ).select(
        RANGE,
        *group_keys,
        *(f"{side}_{suffix}" for side in SIDES for suffix in ("before", "total")),
        (F.col("baseline") + F.col("current")).alias("held"),
        (~is_unresolved.eqNullSafe(True)).alias("settled"),
        end_gap.alias("gap"),
        (
            -F.signum(lower_bound + upper_bound) * _ecdf_difference(*weighted_values)
        ).alias("area"),
    )


def _with_gap_and_area(
    ecdf_steps: DataFrame, order: WindowSpec | None = None
) -> DataFrame:
    """Add `gap` and `area`, treating tied values in the `order` window as a single ECDF step."""
    gap = F.abs(_ecdf_difference("baseline_so_far", "current_so_far"))
    previous_gap = F.abs(
        _ecdf_difference("baseline_so_far - baseline", "current_so_far - current")
    )
    if order is not None:
        gap = F.when(F.lead("value").over(order) == F.col("value"), 0).otherwise(gap)
        previous_gap = F.when(
            F.lag("value").over(order) == F.col("value"), 0
        ).otherwise(previous_gap)
    return ecdf_steps.withColumns(
        {"gap": gap, "area": F.col("value") * (previous_gap - gap)}
    )


def _aggregate_distances(partials: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return partials.groupBy(*group_keys).agg(
        F.max("baseline_total").alias("baseline_count"),
        F.max("current_total").alias("current_count"),
        F.max("gap").alias("ks_statistic"),
        F.sum("area").alias("wasserstein_distance"),
    )
