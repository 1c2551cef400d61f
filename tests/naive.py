"""Unoptimized reference implementations that compute expected test results without Spark."""

import csv
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import accumulate

import numpy as np

from floorwatch.schemas import FEATURES, READING_COLUMNS
from tests.support import load

QUOTED_STRING_PATTERN = re.compile(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'""")


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def filter_finite_rows(rows) -> list[dict]:
    return [row for row in rows if all(finite(row[feature]) for feature in FEATURES)]


def values(rows, feature) -> list[float]:
    return [row[feature] for row in rows if finite(row[feature])]


def to_feature_matrix(rows) -> np.ndarray:
    return np.array([[row[feature] for feature in FEATURES] for row in rows]).reshape(
        -1, 3
    )


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def station_of(row) -> str:
    return row["station_id"]


def day_of(row, column="record_time"):
    return row[column].astimezone(UTC).date()


def load_snapshot_and_new_readings(data_dir) -> tuple[list[dict], list[dict]]:
    snapshot = load(data_dir, "training_snapshot")
    cutoff = max(row["record_time"] for row in snapshot).replace(microsecond=0)
    return snapshot, [
        r for r in load(data_dir, "scored_readings") if r["record_time"] > cutoff
    ]


def standardize(points: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(points, axis=0) > 0
    return (
        (points - points.mean(axis=0))
        * has_variance
        / np.where(has_variance, points.std(axis=0), 1)
    )


def validate_json_document(text, keys) -> dict:
    """Parse the given keys from a JSON object, returning the first validation error as `fault`."""
    try:
        document = json.loads(text, parse_int=float)
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return dict.fromkeys(keys) | {"fault": "malformed"}
    fields = {}
    errors = [] if document.keys() >= set(keys) else ["missing_field"]
    for key in keys:
        field_type, is_valid = (str, bool) if key == "station_id" else (float, finite)
        fields[key] = (
            document.get(key) if isinstance(document.get(key), field_type) else None
        )
        if not is_valid(fields[key]):
            errors.append(f"invalid_{key}")
    return fields | {"fault": errors[0] if errors else None}


def validate_messages(messages) -> list[dict]:
    def normalize_quotes(match):
        if match[1] is None:
            return match[0]
        replacements = {'"': '\\"', "\\'": "'"}
        return (
            '"'
            + re.sub(r'\\.|"', lambda m: replacements.get(m[0], m[0]), match[1])
            + '"'
        )

    validated = []
    for message in messages:
        text = QUOTED_STRING_PATTERN.sub(
            normalize_quotes, (message["value"] or b"").decode(errors="replace")
        )
        validated.append(
            message | validate_json_document(text, ("station_id", *FEATURES))
        )
    return validated


def filter_valid_messages(messages) -> list[dict]:
    return [message for message in validate_messages(messages) if not message["fault"]]


def parse_backup_line(line: str) -> dict | None:
    try:
        station_id, raw_time, *raw_features, raw_outlier, model_id = next(
            csv.reader([line], strict=True)
        )
        time_format = "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in raw_time)
        record_time = datetime.strptime(raw_time, time_format).replace(tzinfo=UTC)
        features = [float(value) if value else None for value in raw_features]
        is_outlier = {"": None, "true": True, "false": False}[raw_outlier.lower()]
    except (csv.Error, KeyError, ValueError):
        return None
    is_well_formed = (
        set("".join(raw_features)) <= set("0123456789+-.eE")
        and raw_time[:19] == f"{record_time:%F %T}"
    )
    if (
        not station_id
        or len(raw_features) != 3
        or not is_well_formed
        or {math.inf, -math.inf} & set(features)
    ):
        return None
    return dict(
        zip(
            READING_COLUMNS,
            (station_id, record_time, *features, is_outlier, model_id or None),
        )
    )


def trailing_mean(history: list[float], prior: float, window_size: int = 300) -> float:
    window = history[-window_size:]
    return (
        float(np.average(window, weights=np.linspace(1, 1.5, len(window))))
        if window
        else prior
    )


def expected_depth(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def grow_forest(points: np.ndarray, num_trees: int, rng) -> list[dict]:
    nodes, sample_size = [], min(256, len(points))

    def grow_subtree(tree_no, node_no, rows):
        node = dict(
            tree_no=tree_no,
            node_no=node_no,
            feature_index=None,
            split=None,
            size=len(rows),
        )
        nodes.append(node)
        splittable_features = np.flatnonzero(np.ptp(rows, axis=0))
        if len(splittable_features) and node_no.bit_length() <= math.ceil(
            math.log2(sample_size)
        ):
            node["feature_index"] = feature = int(rng.choice(splittable_features))
            node["split"] = split = rng.uniform(
                rows[:, feature].min(), rows[:, feature].max()
            )
            grow_subtree(tree_no, 2 * node_no, rows[rows[:, feature] <= split])
            grow_subtree(tree_no, 2 * node_no + 1, rows[rows[:, feature] > split])

    for tree_no in range(num_trees):
        grow_subtree(tree_no, 1, points[rng.sample(range(len(points)), sample_size)])
    return nodes


def compute_anomaly_scores(
    nodes: list[dict], points: np.ndarray, sample_size: int
) -> np.ndarray:
    node_lookup = {(node["tree_no"], node["node_no"]): node for node in nodes}
    tree_numbers = sorted({tree_no for tree_no, _ in node_lookup})
    path_length_sums = np.zeros(len(points))

    def traverse(tree_no, node_no, row_indices):
        node = node_lookup[tree_no, node_no]
        if node["feature_index"] is None or node["split"] is None:
            path_length_sums[row_indices] += (
                node_no.bit_length() - 1 + expected_depth(node["size"])
            )
        elif len(row_indices):
            left_mask = points[row_indices, node["feature_index"]] <= node["split"]
            traverse(tree_no, 2 * node_no, row_indices[left_mask])
            traverse(tree_no, 2 * node_no + 1, row_indices[~left_mask])

    for tree_no in tree_numbers:
        traverse(tree_no, 1, np.arange(len(points)))
    return 2 ** (-path_length_sums / len(tree_numbers) / expected_depth(sample_size))


@cache
class SavedModels:
    """Reference model store loaded from the model tables in a data directory."""

    def __init__(self, data_dir: str):
        self.runs = {run["model_id"]: run for run in load(data_dir, "model_runs")}
        self.nodes = group_by(
            load(data_dir, "model_nodes"), lambda node: node["model_id"]
        )
        self.scalers = {
            (s["model_id"], s["feature"]): s for s in load(data_dir, "model_scalers")
        }
        self.promotions = load(data_dir, "model_promotions")
        self.promotions.sort(key=lambda promotion: promotion["promotion_id"])
        self.active = self.promotions[-1]["model_id"]

    def in_service(self, as_of) -> str:
        first_model_id = min(
            (run["started_at"], model_id) for model_id, run in self.runs.items()
        )[1]
        return [
            first_model_id,
            *(p["model_id"] for p in self.promotions if p["promoted_at"] <= as_of),
        ][-1]

    def scaler(self, model_id: str, statistic: str) -> np.ndarray:
        return np.array(
            [self.scalers[model_id, feature][statistic] for feature in FEATURES]
        )

    def scores(self, model_id: str, points: np.ndarray) -> np.ndarray:
        scaled = (points - self.scaler(model_id, "mean")) / self.scaler(
            model_id, "scale"
        )
        return compute_anomaly_scores(
            self.nodes[model_id], scaled, self.runs[model_id]["sample_size"]
        )

    def judge(self, rows, get_model_id=None) -> list[dict]:
        scored = []
        for model_id, group in group_by(
            rows, get_model_id or (lambda _: self.active)
        ).items():
            for row, score in zip(
                group, self.scores(model_id, to_feature_matrix(group)).tolist()
            ):
                is_outlier = score > self.runs[model_id]["threshold"]
                scored.append(
                    dict(
                        row,
                        model_id=model_id,
                        anomaly_score=score,
                        is_outlier=is_outlier,
                    )
                )
        return scored


def ks_p_value(statistic: float, n: int, m: int) -> float:
    if max(n, m) <= 10_000:
        bound = round(statistic * n * m)
        start, path_counts = 0, [1]
        for i in range(n + 1):
            band = range(
                max((i * m - bound) // n + 1, 0), min((i * m + bound - 1) // n, m) + 1
            )
            previous_counts = path_counts[band.start - start :] + [0] * len(band)
            start = band.start
            path_counts = list(accumulate(previous_counts[: len(band)]))
        total_paths = math.comb(n + m, n)
        p_value = (total_paths - sum(path_counts[-1:])) / total_paths
    else:
        z = max(statistic * math.sqrt(n * m / (n + m)), 0.01)
        p_value = 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 1000)
        )
    return p_value if p_value >= 1e-9 else 0.0


def distances(baseline: list[float], current: list[float]) -> dict:
    support = np.unique(baseline + current)
    baseline_cdf, current_cdf = (
        np.searchsorted(sorted(x), support, "right") / len(x)
        for x in (baseline, current)
    )
    return {
        "baseline_count": len(baseline),
        "current_count": len(current),
        "ks_statistic": float(np.abs(baseline_cdf - current_cdf).max()),
        "wasserstein_distance": float(
            np.abs(baseline_cdf - current_cdf)[:-1] @ np.diff(support)
        ),
    }


def run_drift_tests(baseline_rows, current_rows) -> list[dict]:
    """Return a drift test result for each feature with finite values in both datasets."""
    results = []
    for feature in FEATURES:
        baseline = values(baseline_rows, feature)
        current = values(current_rows, feature)
        if baseline and current:
            metrics = distances(baseline, current)
            p_value = ks_p_value(metrics["ks_statistic"], len(baseline), len(current))
            results.append(
                dict(
                    metrics, feature=feature, ks_p_value=p_value, drifted=p_value < 0.05
                )
            )
    return results
