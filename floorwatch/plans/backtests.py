"""Backtest the drift-triggered retraining policy on historical data."""

import operator
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.clock import in_date_range, utc_date
from floorwatch.functions.values import has_finite_features
from floorwatch.models.forest import ForestSettings
from floorwatch.models.training import train_per_group
from floorwatch.operators.balance import broadcast_if_small
from floorwatch.operators.distances import PeriodSamples
from floorwatch.operators.drift import (
    ALPHA,
    BASELINE_PERIOD,
    build_comparison_roles,
    grouped_ks_tests,
)
from floorwatch.operators.readings import (
    unpivot_features,
    get_key_columns,
    select_features,
)
from floorwatch.sources.local import create_local_dataframe

DAILY_CHECKS_SCHEMA = "record_date date, baseline_date date, max_ks double, drifted_features int, retrained boolean"
INITIAL_LOOKAHEAD = 3
MAX_LOOKAHEAD = 12

DatePair = tuple[date, date]


def rolling_drift_backtest(
    baseline: DataFrame, current: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Test each UTC day for drift in order; a day that drifts becomes the new baseline."""
    checks = _run_daily_checks(_union_with_period(baseline, current), alpha)
    return create_local_dataframe(current.sparkSession, checks, DAILY_CHECKS_SCHEMA)


def walk_forward_retraining(
    baseline: DataFrame,
    current: DataFrame,
    settings: ForestSettings = ForestSettings(),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare daily alert counts between a model retrained on every drift and a static model.

    Each day is scored by the model from the most recent earlier day with drift (`model_date`, null
    for the baseline model), which avoids data leakage. Drift detection is independent of the
    models, so they can all be trained in parallel once the drift dates are known.
    """
    spark = current.sparkSession
    periods = _union_with_period(baseline, current)
    checks = _run_daily_checks(periods, alpha)
    drift_dates = [check["record_date"] for check in checks if check["retrained"]]
    training_rows = periods.filter(F.col("period").isin(BASELINE_PERIOD, *drift_dates))
    models, _ = train_per_group(
        training_rows,
        "period",
        settings,
        row_id=get_key_columns(periods),
        rows_of=_in_periods,
    )

    trained_periods = {row["period"] for row in models.facts.select("period").collect()}
    active_model_date = BASELINE_PERIOD
    for check in checks:
        check["model_date"] = active_model_date
        if check["record_date"] in trained_periods:
            active_model_date = check["record_date"]
    checks_df = create_local_dataframe(
        spark, checks, f"{DAILY_CHECKS_SCHEMA}, model_date date"
    )

    def build_scoring_filter(model_dates: list[date]) -> Column:
        return _in_periods(
            [c["record_date"] for c in checks if c["model_date"] in model_dates]
        )

    # Each group of daily models scans only the days it scores; the static model scans all days.
    model_assignments = checks_df.selectExpr(
        "record_date AS period", "record_date", "model_date"
    )
    scoring_rows = periods.filter(has_finite_features()).join(
        broadcast_if_small(model_assignments), "period"
    )
    daily_models = replace(models.keyed_by("model_date"), rows_of=build_scoring_filter)
    static_predictions = daily_models.only([BASELINE_PERIOD]).score(
        scoring_rows.withColumn("model_date", F.lit(BASELINE_PERIOD))
    )
    predictions = daily_models.score(scoring_rows).select("record_date", "is_outlier")
    predictions = predictions.unionByName(
        static_predictions.selectExpr("record_date", "is_outlier AS static"),
        allowMissingColumns=True,
    )
    counts = {
        "readings": F.count("is_outlier"),
        "alerts": F.count_if("is_outlier"),
        "static_alerts": F.count_if("static"),
    }
    alerts = predictions.groupBy("record_date").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    return checks_df.join(alerts, "record_date", "left").select(
        "record_date",
        F.nullif("model_date", F.lit(BASELINE_PERIOD)).alias("model_date"),
        *(F.zeroifnull(name).alias(name) for name in counts),
        "max_ks",
        "retrained",
    )


def _union_with_period(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union both inputs, adding a `period` column: the UTC date or `BASELINE_PERIOD`."""
    baseline_features, current_features = (
        select_features(df, keep=[*get_key_columns(df), period.alias("period")])
        for df, period in (
            (baseline, F.lit(BASELINE_PERIOD)),
            (current, utc_date("record_time")),
        )
    )
    return baseline_features.unionByName(current_features, allowMissingColumns=True)


def _in_periods(periods: Collection[date]) -> Column:
    """Build a period filter for `_union_with_period` rows that lets scans prune other days."""
    indexed_days = enumerate(sorted(set(periods) - {BASELINE_PERIOD}))
    consecutive_runs = (
        list(run)
        for _, run in groupby(indexed_days, lambda item: item[1].toordinal() - item[0])
    )
    range_filters = (
        in_date_range("record_time", run[0][1], run[-1][1]) for run in consecutive_runs
    )
    return F.col("period").isin(*periods) & reduce(
        operator.or_, range_filters, F.col("period") == BASELINE_PERIOD
    )


def _run_daily_checks(periods: DataFrame, alpha: float) -> list[dict]:
    """Return one drift check per day, so the result size is bounded by the date range.

    Each day's baseline depends on earlier results. Testing sequentially would need one job per day,
    and testing all pairs would replicate every reading once per day. Instead, each pass uses the
    known results, assumes untested days drift, and tests the resulting pairs in one batch.
    """
    days = sorted(
        {row[0] for row in periods.select("period").distinct().collect()}
        - {BASELINE_PERIOD}
    )
    samples = PeriodSamples(unpivot_features(periods, keep=["period", "record_time"]))
    results: dict[DatePair, dict] = {}
    while untested := _find_untested_pairs(days, results):
        results |= _run_drift_tests(periods.sparkSession, samples, untested, alpha)
    return [
        dict(
            results[baseline, day],
            record_date=day,
            baseline_date=None if baseline == BASELINE_PERIOD else baseline,
        )
        for baseline, day in _iter_baseline_pairs(days, results)
    ]


def _iter_baseline_pairs(
    days: Sequence[date], results: Mapping[DatePair, dict]
) -> Iterator[DatePair]:
    baseline = BASELINE_PERIOD
    for day in days:
        yield baseline, day
        if (baseline, day) not in results or results[baseline, day]["retrained"]:
            baseline = day


def _find_untested_pairs(
    days: Sequence[date], results: Mapping[DatePair, dict]
) -> set[DatePair]:
    """Return the (baseline, day) pairs to test next; the lookahead grows with baseline age."""
    day_index = {BASELINE_PERIOD: -1} | {day: index for index, day in enumerate(days)}
    pairs = set()
    for baseline, day in _iter_baseline_pairs(days, results):
        if (baseline, day) not in results:
            lookahead = min(
                INITIAL_LOOKAHEAD * (day_index[day] - day_index[baseline]),
                MAX_LOOKAHEAD,
            )
            pairs.update(
                (baseline, test_day)
                for test_day in days[day_index[day] : day_index[day] + lookahead]
            )
    return pairs - results.keys()


def _run_drift_tests(
    spark: SparkSession, samples: PeriodSamples, pairs: set[DatePair], alpha: float
) -> dict[DatePair, dict]:
    sorted_pairs = sorted(pairs)
    comparisons = {
        pair_id: ([baseline], [day])
        for pair_id, (baseline, day) in enumerate(sorted_pairs)
    }
    roles = build_comparison_roles(spark, comparisons, "pair int, period date")
    period_filter = _in_periods({period for pair in pairs for period in pair})
    distances = samples.distances(roles, "pair", area=False, within=period_filter)
    test_results = (
        grouped_ks_tests(distances, alpha)
        .groupBy("pair")
        .agg(
            F.max("ks_statistic").alias("max_ks"),
            F.count_if("drifted").alias("drifted_features"),
            F.bool_or("drifted").alias("retrained"),
        )
    )
    defaults = {pair: {"drifted_features": 0, "retrained": False} for pair in pairs}
    return defaults | {
        sorted_pairs[row["pair"]]: row.asDict() for row in test_results.collect()
    }
