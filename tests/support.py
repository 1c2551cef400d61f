"""Helpers for building and comparing small test DataFrames."""

import math
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from floorwatch.schemas import READINGS_SCHEMA
from floorwatch.sources.local import create_local_dataframe

BASE_TIMESTAMP = datetime(2025, 4, 4, tzinfo=UTC)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=days, seconds=seconds)


def make_reading(
    station_id,
    record_time,
    humidity=60.0,
    noise_level=50.0,
    temperature=25.0,
    outlier=False,
    model="m",
):
    return {
        "station_id": station_id,
        "record_time": record_time,
        "humidity": humidity,
        "noise_level": noise_level,
        "temperature": temperature,
        "is_outlier": outlier,
        "model_id": model,
    }


def make_panel(metric, kind="latest", window_seconds=300, **settings) -> dict:
    """Build a dashboard panel that sums all series of a metric, unless overridden by `settings`."""
    list_fields = (
        "matchers",
        "legend_labels",
        "band_names",
        "band_limits",
        "selectors",
    )
    return {
        "panel": metric,
        "measure": f"{kind} {window_seconds}",
        "metric": metric,
        "kind": kind,
        "window_seconds": window_seconds,
        "combine": "sum",
        "factor": 1.0,
        "shift": 0.0,
        **dict.fromkeys(("at_most", "divisor_metric")),
        **{name: [] for name in list_fields},
        **settings,
    }


def generate_normal_readings(
    rng, num_rows: int, days: int = 0, warmer: float = 0.0
) -> list[dict]:
    """Generate normally distributed readings for one day, skewed so one station has half the rows."""
    return [
        make_reading(
            "busy" if i % 2 else f"s{i % 6}",
            at(i, days),
            rng.gauss(60, 3),
            rng.gauss(50, 3),
            rng.gauss(25 + warmer, 2),
        )
        for i in range(num_rows)
    ]


def create_readings_df(spark, rows):
    return create_local_dataframe(spark, rows, READINGS_SCHEMA)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def rows_of(df) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def select_columns(rows, *columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by `tolerance`, and NaN equals NaN."""
    actual = actual if isinstance(actual, list) else rows_of(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value, tolerance) for name, value in expected_row.items()
            }


def _approx(value, tolerance):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _row_sort_key(row: dict):
    exact_keys, float_keys = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float):
            float_keys.append((math.isnan(value), 0 if math.isnan(value) else value))
        else:
            exact_keys.append(
                repr(value.timestamp() if isinstance(value, datetime) else value)
            )
    return exact_keys, float_keys
