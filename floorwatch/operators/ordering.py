"""Row numbers and running totals over sequences too large for a single task.

An ordered window over a whole table, or over one high-volume station, runs in a single task. This
module instead partitions the sequence into ranges of roughly equal size, sums each range
independently, and adds the totals of the preceding ranges as an offset.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from floorwatch.sources.scratch import materialize

RANGE = "_range"
RANGES_PER_CORE = 8
ROWS_PER_RANGE = 2_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16
SAMPLED_SHARE = SAMPLES_PER_RANGE / ROWS_PER_RANGE

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def with_bucket_index(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[Mapping], name: str
) -> DataFrame:
    """Add column `name`, the number of ascending `bounds` at or below a row's non-null `columns`.

    Each bound maps column names to JSON values. The lookup is a binary search in generated code,
    with one step per level of a balanced tree.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in df.select(*columns).schema
    }
    df = df.withColumn(name, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        pivots = bounds[2**level - 1 :: 2 ** (level + 1)]
        gte_pivot = None
        for column in reversed(columns):
            pivot = f"get({_array_literal([p[column] for p in pivots], column_types[column])}, {name})"
            tiebreak_expr = f"if({column} = {pivot}, {gte_pivot}, {column} > {pivot})"
            gte_pivot = tiebreak_expr if gte_pivot else f"{column} >= {pivot}"
        df = df.withColumn(
            name, F.expr(f"shiftleft({name}, 1) | if({gte_pivot}, 1, 0)")
        )
    # The single-row explode is an optimizer barrier. Without it, a later join or filter on the
    # result would be inlined through all levels, producing an expression of exponential size.
    return df.withColumn(name, F.explode(F.array(name)))


def with_range_id(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    at_least: int = 1,
    store_sample: bool = False,
) -> DataFrame:
    """Add `RANGE`, a balanced range partition ID that increases with `order` in each `by` group.

    Range boundaries come from a bounded sample and are embedded in the plan as literals, so a task
    retried after an executor loss assigns every row to the same range.

    With `store_sample`, the scan that counts the rows also writes the sample to scratch storage.
    The input is then rescanned only if it is so small that the required sampling fraction exceeds
    `SAMPLED_SHARE`.
    """
    sort_cols = ["_group", *order] if by else order
    keyed_df = df.withColumn("_group", F.hash(*by)) if by else df
    keys = keyed_df.select(*sort_cols, F.rand(0).alias("_draw"))
    row_count, sample_source = (
        _count_and_sample(keys) if store_sample else (df.count(), keys)
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(at_least, RANGES_PER_CORE * cores, row_count // ROWS_PER_RANGE), MAX_RANGES
    )
    fraction = num_ranges * SAMPLES_PER_RANGE / max(row_count, 1)
    sample = (sample_source if fraction <= SAMPLED_SHARE else keys).filter(
        F.col("_draw") < fraction
    )
    bounds_expr = F.filter(
        F.sort_array(F.collect_set(F.struct(*sort_cols))),
        lambda _, position: (position + 1) % SAMPLES_PER_RANGE == 0,
    )
    bounds = json.loads(sample.agg(F.to_json(bounds_expr, _JSON_OPTIONS)).first()[0])
    return with_bucket_index(keyed_df, sort_cols, bounds, RANGE).drop("_group")


def range_totals(
    ranged_df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum each value column X per `by` group and range.

    Also add `X_before`, the sum over the group's preceding ranges, and `X_total`, the group total.
    """
    group_window = Window.partitionBy(*by).orderBy(RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{name}_before": F.zeroifnull(F.sum(name).over(preceding_window))
        for name in value_cols
    }
    sums |= {f"{name}_total": F.sum(name).over(full_window) for name in value_cols}
    per_range = ranged_df.groupBy(RANGE, *by).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return per_range.withColumns(sums)


def with_running_totals(
    ranged_df: DataFrame,
    value_cols: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add the inclusive running total `X_so_far` and group total `X_total` for each value column X.

    Sums are grouped by the non-null `by` columns, and the input must come from `with_range_id`. If
    `totals` from `range_totals` is provided, only rows in the ranges it contains are returned.
    """
    totals = range_totals(ranged_df, value_cols, by) if totals is None else totals
    offset_cols = [f"{name}_before" for name in value_cols]
    offsets = totals.select(
        RANGE, *by, *offset_cols, *(f"{name}_total" for name in value_cols)
    )
    if not by:
        # Safe to broadcast: one row per range, so at most MAX_RANGES rows.
        offsets = F.broadcast(offsets)
    range_window = (
        Window.partitionBy(RANGE, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        f"{x}_so_far": F.col(f"{x}_before") + F.sum(x).over(range_window)
        for x in value_cols
    }
    return ranged_df.join(offsets, [RANGE, *by]).withColumns(sums).drop(*offset_cols)


def with_running_max(df: DataFrame, value: str, order: Sequence[str]) -> DataFrame:
    """Add `X_max`, the table-wide running maximum of column X, including the current row."""
    ranged_df = with_range_id(df, order)
    preceding_window = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # Safe to broadcast: one row per range, so at most MAX_RANGES rows.
    preceding_max = ranged_df.groupBy(RANGE).agg(
        F.max(F.max(value)).over(preceding_window).alias("_carried")
    )
    local_max = F.max(value).over(Window.partitionBy(RANGE).orderBy(*order))
    running_max = F.greatest("_carried", local_max).alias(f"{value}_max")
    return ranged_df.join(F.broadcast(preceding_max), RANGE).select(
        *df.columns, running_max
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend `position`, the 1-based row number within each `by` group in ascending `order`."""
    ranged_df = with_range_id(df, order, by).withColumn("_row", F.lit(1))
    numbered_df = with_running_totals(ranged_df, ["_row"], order, by)
    return numbered_df.select(F.col("_row_so_far").alias("position"), *df.columns)


def _count_and_sample(keys: DataFrame) -> tuple[int, DataFrame]:
    """Count all rows and materialize those with `_draw` below `SAMPLED_SHARE` in a single scan."""
    observation = Observation()
    observed_df = keys.observe(observation, F.count("*").alias("rows"))
    sample = materialize(
        observed_df.filter(F.col("_draw") < SAMPLED_SHARE), "range-sample"
    )
    return observation.get["rows"], sample


def _array_literal(values: list, element_type: str) -> str:
    """Return SQL for a constant array of any length, as one hex token that needs no escaping."""
    return f"from_json(string(X'{json.dumps(values).encode().hex()}'), 'array<{element_type}>')"
