"""Operators on metric samples: (`metric`, `labels`, `ts`, `value`).

A series is identified by a metric and a label set. Unless stated otherwise, null and non-finite
values are ignored and duplicate timestamps in a series resolve to the maximum value. Results on the
one-minute grid have a `step_time`, with a lookback window of (step_time - length, step_time].

Samples are pre-aggregated per series and minute, then rolled up into longer periods, so no task
ever holds an entire series.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorwatch.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from floorwatch.functions.labels import label_columns, label_set, format_labels
from floorwatch.functions.values import finite_or_null, is_finite
from floorwatch.operators.runs import find_runs

SERIES_KEY = ("metric", "series")
LOOKBACK_MINUTES = 5


def metric_is(*names: str) -> Column:
    """Return a predicate matching samples of any of the given metrics."""
    return F.col("metric").isin(*names)


def is_counter() -> Column:
    """Return a predicate matching counters: metrics that only increase or reset to zero."""
    return F.col("metric").endswith("_total")


def select_series(
    samples: DataFrame,
    metric: str,
    matchers: Sequence[Column] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter raw samples by metric, label matchers and the inclusive range `start` to `end`."""
    condition = metric_is(metric)
    if start:
        condition &= F.col("ts") >= timestamp_literal(start)
    if end:
        condition &= F.col("ts") <= timestamp_literal(end)
    for matcher in matchers:
        condition &= matcher
    return samples.filter(condition)


def show_labels(rows: DataFrame, name: str = "series_labels") -> DataFrame:
    """Replace the `labels` map with a formatted string column called `name`."""
    return rows.withColumn("labels", format_labels(label_set())).withColumnRenamed(
        "labels", name
    )


def downsample_metrics(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and keep only the last sample per minute for each gauge."""
    bucket = F.when(is_counter(), F.col("ts")).otherwise(ceil_time("ts", MINUTE))
    latest = (
        _get_finite_samples(samples)
        .groupBy(bucket, *SERIES_KEY)
        .agg(F.max(F.struct("ts", "value")).alias("last"))
    )
    return _restore_labels(latest.select(*SERIES_KEY, "last.*"))


def sample_gauges(
    samples: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return each series' latest `value` and `sample_time` per step, omitting empty windows."""
    latest = latest_at_steps(
        _get_finite_samples(samples), SERIES_KEY, ["value"], lookback_minutes
    )
    return _restore_labels(latest.withColumnRenamed("ts", "sample_time"))


def latest_at_steps(
    rows: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Return the latest `ts` and `value_cols` per group and step; ties take the largest values."""
    return (
        rows.groupBy(ceil_time("ts", MINUTE).alias("step_time"), *by)
        .agg(F.max(F.struct("ts", *value_cols)).alias("last"))
        .select(*by, "step_time", "last.*")
        .transform(_explode_to_steps, minutes)
        .groupBy(*by, "step_time")
        .agg(
            F.max("ts").alias("ts"),
            *(F.max_by(name, "ts").alias(name) for name in value_cols),
        )
    )


def counter_rates(samples: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Compute each counter's `rate` over the window and `instant_rate` from its last two samples.

    Rates are per second between observed samples and are not extrapolated to the window bounds.
    A window needs at least two samples. A decrease is treated as a counter reset to zero.
    """
    spans = _minute_spans(samples)
    if window_minutes != 1:
        spans = _merge_spans(
            _explode_to_steps(spans, window_minutes), ["step_time", *SERIES_KEY]
        )
    rate = F.col("increase") / seconds_between("first_ts", "last_ts")
    rates = spans.filter("samples > 1").withColumn("rate", rate)
    return _restore_labels(
        rates.select(*SERIES_KEY, "step_time", "rate", "instant_rate")
    )


def counter_rate(samples: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Return the rate from `counter_rates` as the series' `value`."""
    rates = counter_rates(samples, window_minutes)
    return rates.drop("instant_rate").withColumnRenamed("rate", "value")


def counter_instant_rate(samples: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Return the instant rate from `counter_rates` as the series' `value`."""
    rates = counter_rates(samples, window_minutes)
    return rates.drop("rate").withColumnRenamed("instant_rate", "value")


def counter_increase(samples: DataFrame) -> DataFrame:
    """Return each counter's `samples` and `resets` counts and its total `increase`."""
    minute_spans = _minute_spans(samples).withColumn("day", ceil_time("step_time", DAY))
    totals = _merge_spans(_merge_spans(minute_spans, ["day", *SERIES_KEY]), SERIES_KEY)
    return _restore_labels(totals.select(*SERIES_KEY, "samples", "resets", "increase"))


def compute_window_metrics(
    samples: DataFrame, first_step: Column, last_step: Column
) -> DataFrame:
    """Compute `latest`, `increase`, `rate` and `instant_rate` per series and step in a range.

    Each sample's `window_seconds` sets its lookback. All results but `latest` need two samples.
    Time is split into window-sized blocks, so each window is a suffix of one block plus a prefix
    of the next, and the cost per step is independent of the window length.
    """
    by = [*SERIES_KEY, "window_seconds"]
    window_micros = F.col("window_seconds").cast("bigint") * SECOND
    bounds = {
        "block_end": ceil_time("first_ts", window_micros),
        "first_step": ceil_time("first_ts", MINUTE),
        "last_step": floor_time(shift_time("first_ts", window_micros - 1), MINUTE),
    }
    points = _point_spans(samples, "window_seconds").withColumns(bounds)
    partial_spans = _prefix_and_suffix_spans(
        _merge_spans(points, [*by, *bounds]), [*by, "block_end"]
    )
    start = F.greatest("first_step", first_step)
    end = F.least("last_step", last_step)
    steps = F.sequence(F.unix_micros(start), F.unix_micros(end), F.lit(MINUTE))
    step_spans = partial_spans.filter(start <= end).withColumn(
        "step_time", F.explode(steps)
    )
    windows = _merge_spans(step_spans, [*by, "step_time"])
    counter_exprs = {
        "increase": F.col("increase"),
        "rate": F.col("increase") / seconds_between("first_ts", "last_ts"),
        "instant_rate": F.col("instant_rate"),
    }
    return _restore_labels(
        windows.select(
            *by,
            F.timestamp_micros("step_time").alias("step_time"),
            F.col("last_value").alias("latest"),
            *(
                F.when(F.col("samples") > 1, expr).alias(name)
                for name, expr in counter_exprs.items()
            ),
        )
    )


def aggregate_series(steps: DataFrame, without: Sequence[str]) -> DataFrame:
    """Count, sum and average the series of each metric that differ only in the given labels."""
    grouped = steps.groupBy("metric", label_set(without).alias("series"), "step_time")
    return _restore_labels(
        grouped.agg(
            F.count("*").alias("series_count"),
            F.sum("value").alias("total"),
            F.avg("value").alias("average"),
        )
    )


def merge_series(
    steps: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate series into one wide row per step and combination of `by` label values."""
    grouped = steps.groupBy(*label_columns(*by), "step_time")
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def sum_series(metric: str) -> Column:
    """Sum a metric's series in `merge_series`; null if it has none."""
    return F.sum(F.when(metric_is(metric), F.col("value")))


def average_series(metric: str) -> Column:
    """Compute the unweighted mean of a metric's series in `merge_series`; null if it has none."""
    return F.avg(F.when(metric_is(metric), F.col("value")))


def count_series(metric: str, predicate: Column | None = None) -> Column:
    """Count a metric's series matching `predicate` in `merge_series`; null if it has no series."""
    indicator = F.lit(1) if predicate is None else predicate.cast("int")
    return F.sum(F.when(metric_is(metric), indicator))


def series_ratio(numerator: str, denominator: str) -> Column:
    """Express one metric as a percentage of another in `merge_series`; null if undefined."""
    return F.try_divide(100 * sum_series(numerator), sum_series(denominator))


def utilization(idle: Column, fully_idle: float) -> Column:
    """Return percent utilization from an idle measure that equals `fully_idle` under no load."""
    return 100 - 100 * idle / fully_idle


def sort_series(
    rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add an ascending row number, `position`, to aggregated series within each step and group."""
    window = Window.partitionBy("step_time", *partition_cols).orderBy(*order)
    return rows.withColumn("position", F.row_number().over(window))


def reduce_series(samples: DataFrame) -> DataFrame:
    """Return each series' last, last non-null, min, max and total; null points are counted."""
    value = F.col("value")
    grouped = _deduplicate_samples(_with_series_key(samples)).groupBy(*SERIES_KEY)
    return _restore_labels(
        grouped.agg(
            F.count("*").alias("points"),
            F.max_by(value, "ts").alias("last_point"),
            F.max_by(value, F.when(value.isNotNull(), F.col("ts"))).alias(
                "last_non_null"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("total"),
        )
    )


def label_values(samples: DataFrame) -> DataFrame:
    """Count distinct series per metric, label name and label value."""
    return (
        _with_series_key(samples)
        .select(*SERIES_KEY)
        .distinct()
        .select("metric", F.inline("series").alias("label_name", "label_value"))
        .groupBy("metric", "label_name", "label_value")
        .agg(F.count("*").alias("series_count"))
    )


def target_outages(samples: DataFrame) -> DataFrame:
    """Find runs of consecutive failed scrapes for each target, with their recovery times."""
    scrapes = _deduplicate_samples(_get_finite_samples(samples.filter(metric_is("up"))))
    outages = find_runs(scrapes, ["series"], "ts", F.col("value") == 0, keep="state")
    return _restore_labels(
        outages.selectExpr(
            "series",
            "started_at AS down_from",
            "next_at AS recovered_at",
            "length AS failed_scrapes",
        )
    )


def _with_series_key(samples: DataFrame) -> DataFrame:
    return samples.select("metric", label_set().alias("series"), "ts", "value")


def _restore_labels(keyed_df: DataFrame) -> DataFrame:
    labels = F.map_from_entries("series")
    return keyed_df.withColumn("series", labels).withColumnRenamed("series", "labels")


def _get_finite_samples(samples: DataFrame) -> DataFrame:
    return _with_series_key(samples.filter(is_finite("value")))


def _deduplicate_samples(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.groupBy(*SERIES_KEY, "ts").agg(
        F.max(finite_or_null("value")).alias("value")
    )


def _explode_to_steps(rows: DataFrame, minutes: int) -> DataFrame:
    """Replicate each minute's row to every step whose lookback window includes that minute."""
    if minutes < 1:
        raise ValueError(f"a window is at least one minute long, got {minutes}")
    offset = F.explode(F.sequence(F.lit(0), F.lit(minutes - 1).cast("bigint")))
    shifted_step = shift_time("step_time", F.col("_delay") * MINUTE)
    return (
        rows.withColumn("_delay", offset)
        .withColumn("step_time", shifted_step)
        .drop("_delay")
    )


def _point_spans(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a single-sample span for each series, timestamp and combination of `extra_keys`."""
    finite_samples = samples.filter(is_finite("value")).withColumn(
        "series", label_set()
    )
    points = finite_samples.groupBy(*SERIES_KEY, *extra_keys, "ts").agg(
        F.max("value").alias("value")
    )
    return points.selectExpr(
        *SERIES_KEY,
        *extra_keys,
        "ts AS first_ts",
        "ts AS last_ts",
        "value AS first_value",
        "value AS last_value",
        "1L AS samples",
        "0L AS resets",
        "0D AS increase",
        "double(NULL) AS instant_rate",
    )


def _minute_spans(samples: DataFrame) -> DataFrame:
    """Aggregate each counter's samples into one span per minute."""
    points = _point_spans(samples).withColumn(
        "step_time", ceil_time("first_ts", MINUTE)
    )
    return _merge_spans(points, ["step_time", *SERIES_KEY])


def _counter_delta(prev_value: Column, value: Column) -> Column:
    return F.when(value < prev_value, value).otherwise(value - prev_value)


def _prefix_and_suffix_spans(spans: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Compute the cumulative prefix and suffix aggregates for each span within its block.

    Each has a step range, `first_step` to `last_step`, whose windows cover exactly that part.
    """
    asc_window = Window.partitionBy(*block_cols).orderBy("first_ts")
    desc_window = Window.partitionBy(*block_cols).orderBy(F.desc("first_ts"))
    delta = _counter_delta(F.lag("last_value").over(asc_window), F.col("first_value"))
    gap_seconds = seconds_between(F.lag("last_ts").over(asc_window), "first_ts")
    with_deltas = spans.withColumns(
        {
            "growth_in": F.zeroifnull(delta),
            "growth_out": F.zeroifnull(
                _counter_delta(
                    F.col("last_value"), F.lead("first_value").over(asc_window)
                )
            ),
            "instant_rate": F.coalesce("instant_rate", delta / gap_seconds),
        }
    )

    def build_running_totals(
        window: WindowSpec, delta_col: str, *boundary_cols: str
    ) -> dict[str, Column]:
        sums = {name: F.sum(name).over(window) for name in ("samples", "resets")}
        sums["increase"] = F.sum(F.col("increase") + F.col(delta_col)).over(window)
        return sums | {name: F.first(name).over(window) for name in boundary_cols}

    prefix = build_running_totals(asc_window, "growth_in", "first_ts", "first_value")
    step_before_next_span = shift_time(F.lead("first_step").over(asc_window), -MINUTE)
    prefix["last_step"] = F.least(
        step_before_next_span, floor_time("block_end", MINUTE)
    )
    suffix = build_running_totals(
        desc_window, "growth_out", "last_ts", "last_value", "instant_rate"
    )
    step_before_suffix = F.greatest(
        F.lag("last_step").over(asc_window), floor_time("block_end", MINUTE)
    )
    suffix["first_step"] = shift_time(step_before_suffix, MINUTE)
    fields = spans.drop(*block_cols).columns
    parts = (
        F.struct(*(part.get(name, F.col(name)).alias(name) for name in fields))
        for part in (prefix, suffix)
    )
    return with_deltas.select(*block_cols, F.array(*parts).alias("parts")).select(
        *block_cols, F.inline("parts")
    )


def _merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive counter spans, including the increase between them."""
    window = Window.partitionBy(*by).orderBy("first_ts")
    with_previous = spans.withColumns(
        {
            "value_before": F.lag("last_value").over(window),
            "ts_before": F.lag("last_ts").over(window),
        }
    )
    value = F.col("first_value")
    prev_value = F.col("value_before")
    delta = _counter_delta(prev_value, value)
    instant_rate = F.coalesce(
        "instant_rate", delta / seconds_between("ts_before", "first_ts")
    )
    return with_previous.groupBy(*by).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("first_value", "first_ts").alias("first_value"),
        F.max_by("last_value", "first_ts").alias("last_value"),
        F.sum("samples").alias("samples"),
        (F.sum("resets") + F.count_if(value < prev_value)).alias("resets"),
        F.sum(F.col("increase") + F.zeroifnull(delta)).alias("increase"),
        F.max_by(instant_rate, "first_ts").alias("instant_rate"),
    )
