"""Evaluate a table-driven dashboard for selected series over a time range.

Each definition row describes one `measure` of a `panel`. It filters the series of a `metric` by its
`matchers` and computes a result of the given `kind` per series and minute. Results up to `at_most`
are aggregated per job and legend, divided by those of the optional `divisor_metric`, scaled by
`factor`, offset by `shift`, and assigned a threshold band.
"""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_time,
    epoch_micros,
    floor_time,
)
from floorwatch.functions.labels import label, label_matches
from floorwatch.operators.balance import broadcast_if_small
from floorwatch.operators.series import compute_window_metrics

MEASURE_KEY = ["panel", "measure"]
CURVE_KEY = ["panel", "job", "legend", "measure"]
MEASURE_KINDS = ("latest", "increase", "rate", "instant_rate")
SELECTORS = ("job", "instance", "topic")
# Time range the definitions assume. For any other, increases use the full range as their window.
REFERENCE_RANGE = HOUR


def dashboard_curves(
    samples: DataFrame,
    definitions: DataFrame,
    label_filters: Mapping[str, str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute each curve's `value` and `band` per minute from `start` to `end`, omitting gaps.

    `label_filters` maps 'job', 'instance' or 'topic' to a full-match pattern. Each filter applies
    only to measures whose `selectors` include that label. By default, all series and all history
    are returned. The variable numeric ID is stripped from scoring driver metric names.
    """
    label_filters = label_filters or {}
    if not label_filters.keys() <= set(SELECTORS):
        raise ValueError(f"series can be chosen by {', '.join(SELECTORS)}")
    start_us, end_us = _resolve_time_range(samples, start, end)
    if end_us - start_us != REFERENCE_RANGE:
        increase_window = F.when(
            F.col("kind") == "increase", max(1, math.ceil((end_us - start_us) / SECOND))
        )
        window_seconds = F.coalesce(increase_window, "window_seconds")
        definitions = definitions.withColumn("window_seconds", window_seconds)
    source = F.explode(
        F.array_distinct(F.array_compact(F.array("metric", "divisor_metric")))
    )
    measure_inputs = definitions.withColumn("source", source).withColumn(
        "metric", F.col("source")
    )

    results = _evaluate_series(samples, measure_inputs, label_filters, start_us, end_us)
    aggregated = _aggregate_by_curve(results, measure_inputs, label_filters).join(
        broadcast_if_small(definitions), MEASURE_KEY
    )
    numerator, denominator = (
        F.max(F.when(F.col("source") == F.col(metric_col), F.col("x")))
        for metric_col in ("metric", "divisor_metric")
    )
    ratio = F.when(F.first("divisor_metric").isNull(), numerator).otherwise(
        F.try_divide(numerator, denominator)
    )
    thresholds_met = F.filter("band_limits", lambda limit: limit <= F.col("value"))
    return (
        aggregated.groupBy(*CURVE_KEY, "step_time", "band_names", "band_limits")
        .agg((F.first("shift") + F.first("factor") * ratio).alias("value"))
        .filter("value IS NOT NULL")
        .select(
            *CURVE_KEY,
            "step_time",
            "value",
            F.get("band_names", F.size(thresholds_met)).alias("band"),
        )
    )


def summarize_curves(curves: DataFrame) -> DataFrame:
    """Return each curve's point count, min and max, and its latest step, value and band."""
    return curves.groupBy(*CURVE_KEY).agg(
        F.count("*").alias("points"),
        F.max("step_time").alias("last_step"),
        F.max_by("value", "step_time").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("band", "step_time").alias("band"),
    )


def _resolve_time_range(
    samples: DataFrame, start: datetime | None, end: datetime | None
) -> tuple[int, int]:
    """Return bounds in epoch microseconds, defaulting to whole minutes enclosing the samples."""
    if start and end:
        return epoch_micros(start), epoch_micros(end)
    bounds = (
        F.unix_micros(ceil_time(agg_func("ts"), MINUTE)) for agg_func in (F.min, F.max)
    )
    earliest, latest = (micros or 0 for micros in samples.agg(*bounds).first())
    return epoch_micros(start) if start else earliest - MINUTE, (
        epoch_micros(end) if end else latest
    )


def _build_selector_filter(label_filters: Mapping[str, str]) -> Column:
    condition = F.lit(True)
    for name, pattern in label_filters.items():
        condition &= ~F.array_contains("selectors", name) | label_matches(name, pattern)
    return condition


def _evaluate_series(
    samples: DataFrame,
    measure_inputs: DataFrame,
    label_filters: Mapping[str, str],
    start_us: int,
    end_us: int,
) -> DataFrame:
    """Compute window metrics once per required series and window, shared across measures."""
    shared_selectors = (
        F.when(F.bool_and(F.array_contains("selectors", name)), name)
        for name in SELECTORS
    )
    required_windows = measure_inputs.groupBy("metric", "window_seconds").agg(
        F.array_compact(F.array(*shared_selectors)).alias("selectors")
    )
    lookback_us = (measure_inputs.agg(F.max("window_seconds")).first()[0] or 0) * SECOND
    scan_start, start, end = (
        F.timestamp_micros(F.lit(micros))
        for micros in (start_us - lookback_us, start_us, end_us)
    )
    filtered_samples = (
        samples.filter((F.col("ts") > scan_start) & (F.col("ts") <= end))
        .withColumn("metric", F.regexp_replace("metric", "^driver_[0-9]+_", "driver_"))
        .join(broadcast_if_small(required_windows), "metric")
        .filter(_build_selector_filter(label_filters))
    )
    return compute_window_metrics(
        filtered_samples, ceil_time(start, MINUTE), floor_time(end, MINUTE)
    )


def _aggregate_by_curve(
    results: DataFrame, measure_inputs: DataFrame, label_filters: Mapping[str, str]
) -> DataFrame:
    """Aggregate series results into column `x` per curve, step and `source` metric."""
    matches_labels = F.forall(
        "matchers", lambda m: (label(m["label"]) == m["value"]) == m["equal"]
    )
    result = F.coalesce(
        *(F.when(F.col("kind") == kind, F.col(kind)) for kind in MEASURE_KINDS)
    )
    legend = F.array_join(F.transform("legend_labels", lambda name: label(name)), ",")
    aggregates = {"sum": F.sum(result), "mean": F.avg(result), "count": F.count(result)}
    agg_expr = F.coalesce(
        *(
            F.when(F.col("combine") == method, expr)
            for method, expr in aggregates.items()
        )
    )
    return (
        results.join(broadcast_if_small(measure_inputs), ["metric", "window_seconds"])
        .filter(
            matches_labels
            & _build_selector_filter(label_filters)
            & (result <= F.coalesce("at_most", F.lit(math.inf)))
        )
        .withColumns({"job": label("job"), "legend": legend})
        .groupBy(*CURVE_KEY, "step_time", "source", "combine")
        .agg(agg_expr.alias("x"))
        .drop("combine")
    )
