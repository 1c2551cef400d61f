"""A small plant dataset of edge cases: ties, duplicates, nulls, unusual strings and key skew.

All data is synthetic, including the deliberately malformed messages and CSV lines.
"""

import json
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from floorwatch.schemas import FEATURES
from tests import naive
from tests.support import at, make_panel, make_reading, generate_normal_readings

STATIONS = ["busy"] * 4 + [
    "a",
    "A",
    "a ",
    ' #bay, "7"',
    "küh\\l\n東",
    "𝒳",
    "ｚ",
    "it's",
]
GAPS = [0.001, 0.5, 1, 1, 1, 1, 2, 59.999, 60, 60, 60.001, 300, 3600]
BODY = '"humidity": 60.5, "noise_level": 50, "temperature": 2.5e1'
JSON_PAYLOADS = [
    "{BODY}",
    ' {\n"note": "x]}", BODY}\t',
    '{BODY, "humidity": 5.25}',
    '{BODY, "humidity": "60"}',
    '{"humidity": true, BODY}',
    '{BODY, "humidity": "NaN"}',
    '{BODY, "humidity": NaN, "noise_level": null}',
    '{BODY, "noise_level": -Infinity}',
    '{BODY, "noise_level": 1e999}',
    '{BODY, "temperature": [25]}',
    '{BODY, "temperature": {"value": 25}}',
    '{BODY, "temperature": false}',
    '{BODY, "temperature": -0.0}',
    '{BODY, "temperature": 0}',
    '{BODY, "station_id": 7}',
    '{BODY, "station_id": ""}',
    '{BODY, "station_id": null}',
    '{BODY, "station_id": ["a"]}',
    '{BODY, "extra": nan}',
    '{BODY, "extra": [None]}',
    "{BODY, 'extra': 'it\\'s'}",
    '{"inner": {BODY}}',
    '{"Humidity": 1, "noise_level": null, "temperature": 1, "station_id": "a"}',
    "{BODY} trailing",
    "{BODY}{BODY}",
    "{BODY},{BODY}",
    "{BODY}]}",
    "{BODY,}",
    "{BODY",
    "[{BODY}]",
    "{}",
    "null",
    '"text"',
    "7",
    "",
]
# Payloads that a lenient JSON parser handles incorrectly.
ADVERSARIAL_PAYLOADS = [
    '{BODY}],"x":[',
    '{BODY}],"closed":true} junk',
    '{BODY}, {"end": true}]',
    '{BODY, "x": +INF}',
    '{BODY, "x": +Infinity}',
    '{BODY, "x": "+INF"}',
    '{BODY, "humidity": +INF}',
    '{BODY, "humidity": -INF}',
    '{BODY, "humidity": "d5"}',
    '{BODY, "humidity": 01}',
    '{BODY, "hum\\u0069dity": 7}',
    '{BODY, "humidity": {"v": 1, "v": 2}}',
    '{BODY, "humidity": {"v": 1, "v": 2}, "humidity": 5}',
    '{BODY, "x": ' + "9" * 1200 + "}",
    '{BODY, "humidity": 0.' + "3" * 1200 + "}",
    '{BODY, "' + "k" * 60_000 + '" : 1}',
    '{BODY, "x": [' + "1, " * 20_000 + "1]}",
    "{BODY, 1: 2}",
]
CSV_LINES = [
    "station_id,record_time,humidity,noise_level,temperature,is_outlier,model_id",
    "a,2025-03-02 08:15:00.250,60.5,50,2.5e1,True,first",
    "a,2025-03-02 08:15:00.25,,,,,",
    "a ,2025-03-02 08:15:00.250,-1,+2,.5,FALSE, m ",
    '"b, ""7""","2025-03-02 23:59:59.999999","1.","","3",false,""',
    "東,2025-03-03 00:00:00,1,2,3,,m",
    "東,2025-03-03 00:00:00,9,9,9,maybe,m",
    "c,0000-01-01 00:00:00,1,2,3,,m",
    "c,1499-01-01 00:00:00,1,2,3,,m",
    "c,1969-12-31 23:59:59.5,1,2,3,,m",
    "c,2025-02-30 00:00:00,1,2,3,,m",
    "c,2025-03-02 24:00:00,1,2,3,,m",
    "c,2025-03-02 08:15:60,1,2,3,,m",
    "c,2025-3-2 08:15:00,1,2,3,,m",
    "c,2025-03-02T08:15:00,1,2,3,,m",
    "c,2025-03-02 08:15:00.1234567,1,2,3,,m",
    "c,2025-03-02 08:15:01,NaN,2,3,,m",
    "c,2025-03-02 08:15:02,1e999,2,3,,m",
    "c,2025-03-02 08:15:03, 1,2,3,,m",
    "c,2025-03-02 08:15:04,1.5f,2,3,,m",
    "c,2025-03-02 08:15:05,1,2,3,yes,m",
    "c,2025-03-02 08:15:06,1,2,3,true",
    "c,2025-03-02 08:15:07,1,2,3,true,m,",
    'c,2025-03-02 08:15:08,1,2,3,true,"m',
    '"",2025-03-02 08:15:09,1,2,3,true,m',
    "c,,1,2,3,true,m",
    '"' + 'long ""' * 5000 + '",2025-03-02 08:15:10,1,2,3,true,m',
    "",
]
GAUGES = {
    "up": [0, 0, 1, 1, 1],
    "broker_leader_count": [0, 4],
    "broker_partition_count": [0, 8],
    "broker_under_replicated": [0, 0, 1, 4],
    "controller_active": [0, 1],
    "partition_replicas": [1, 2],
    "log_size_bytes": [100, 200],
    "purgatory_size": [0, 7],
    "request_time_ms": [499, 500, 599, 600, 800],
    "network_idle_ratio": [0.0625, 0.125, 1.5],
    "jvm_threads": [70, 80],
    "store_connections": [1, 2],
    "driver_9_heap_used_bytes": [5, 6],
    "driver_10_heap_used_bytes": [5, 6],
    "driver_x_heap_used_bytes": [1],
}
COUNTERS = (
    "messages_in_total",
    "bytes_in_total",
    "requests_total",
    "failed_fetch_total",
    "handler_idle_ns_total",
    "cpu_seconds_total",
    "gc_seconds_total",
)
LABEL_SETS = [
    {"job": "east", "instance": "broker-1", "request": "Produce", "quantile": "0.99"},
    {"job": "east", "instance": "broker-2", "request": "Produce", "quantile": "0.99"},
    {"job": "east", "instance": "broker-3", "topic": "sensor-feed"},
    {"job": "east", "instance": "broker-1", "topic": "alerts"},
    {"instance": "broker-1", "request": "FetchFollower", "quantile": "0.99"},
    {},
]
COLUMN_TYPES = {
    "labels": pa.map_(pa.string(), pa.string()),
    **dict.fromkeys(("n_estimators", "random_state", "sample_size"), pa.int32()),
    **dict.fromkeys(("feature_index", "size", "window_seconds"), pa.int32()),
}


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    readings = _generate_readings(rng)
    tables = {
        "scored_readings": readings,
        "training_snapshot": _generate_snapshot(rng, readings),
        "reading_writes": _generate_writes(rng, readings),
        "sensor_messages": _generate_messages(rng, readings),
        "api_requests": _generate_requests(rng, readings),
        "backup_lines": [
            {"line_no": 3 * i, "line": line} for i, line in enumerate(CSV_LINES)
        ],
        "metric_samples": _generate_samples(rng),
        **_generate_models(rng),
        "broker_samples": [
            dict(row, metric=f"more_{row['metric']}") for row in _generate_samples(rng)
        ],
        "dashboard_panels": _generate_panels(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = {
            c: pa.array([row[c] for row in rows], COLUMN_TYPES.get(c)) for c in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def _maybe_corrupt(rng, value):
    return rng.choice([None, nan, inf, -inf]) if rng.random() < 0.05 else float(value)


def _random_reading(rng, station, time):
    humidity = rng.gauss(60, 3)
    noise = 0.1 if station == "A" else round(humidity / 2 + rng.gauss(20, 2))
    temperature = rng.gauss(27 if time > at(days=-1) else 25, 2) + humidity / 9
    features = (_maybe_corrupt(rng, value) for value in (humidity, noise, temperature))
    is_outlier = rng.choice([True, True, False, False, None])
    return make_reading(
        station,
        time,
        *features,
        is_outlier,
        rng.choice(["007", "b", "c", "B", "", None]),
    )


def _generate_readings(rng):
    keys = {
        ("lone", at(-0.25, days=-4)),
        ("a", at(-1, days=-4)),
        ("late", at(-0.5, days=1)),
    }
    keys |= {
        (station, at(seconds)) for station in STATIONS for seconds in (-86400, -300, 0)
    }
    for station in STATIONS:
        for day in (-9, -5, -3, -2, -1, 0):
            seconds = -120
            for _ in range(18):
                seconds += rng.choice(GAPS)
                keys.add((station, at(seconds, day)))
    rows = [_random_reading(rng, *key) for key in sorted(keys)]
    return rows + [
        make_reading("dead", at(3590 + i, -5), None, nan, inf) for i in range(20)
    ]


def _generate_snapshot(rng, readings):
    rows = [make_reading("gone", at(0, -6))]
    for row in readings:
        if row["record_time"] < at(days=-4) and (
            row["station_id"] == "lone" or rng.random() < 0.9
        ):
            modified_row = _random_reading(rng, row["station_id"], row["record_time"])
            rows.append(modified_row if rng.random() < 0.1 else row)
    return rows


def _generate_writes(rng, readings):
    keys = [(row["station_id"], row["record_time"]) for row in rng.sample(readings, 15)]
    keys += [("new", at(1)), ("new", at(days=3)), ("", at()), (None, at()), ("a", None)]
    rows = []
    for write_id in range(-5, 70):
        station, time = rng.choice(keys)
        rows.append(
            dict(
                _random_reading(rng, station, at()), record_time=time, write_id=write_id
            )
        )
    return rows + rows[:20]


def _generate_messages(rng, readings):
    messages = [(at(), None), (at(), b"\xff\xfe{'station_id'")]
    messages.append((at(), b'{"station_id": "a\xff", ' + BODY.encode() + b"}"))
    for text in JSON_PAYLOADS:
        messages.append(
            (at(), text.replace("BODY", f'"station_id": "a", {BODY}').encode())
        )
    for row in readings:
        fields = {name: row[name] for name in ("station_id", *FEATURES)}
        messages.append(
            (row["record_time"], rng.choice([repr, json.dumps])(fields).encode())
        )
    messages += rng.sample(messages, 60) + [messages[3]] * 50
    rng.shuffle(messages)
    messages += [
        (at(), text.replace("BODY", f'"station_id": "a", {BODY}').encode())
        for text in ADVERSARIAL_PAYLOADS
    ]
    return [
        {"msg_offset": 2 * i, "sent_at": t, "value": v}
        for i, (t, v) in enumerate(messages)
    ]


def _generate_requests(rng, readings):
    ranges = [
        "0m",
        "5m",
        "001h",
        "1d",
        "99999d",
        "100000d",
        "1H",
        "1h\n",
        "-5m",
        "٣m",
        "",
        None,
    ]
    limits = [None, "0", "1", "03", "9999", "10000", "-3", "5\n", "2.5", ""]
    requests = [("outliers_count", text, None) for text in ranges] * 4
    requests += [("latest_anomalies", text, None) for text in limits] * 3
    requests += [
        ("predict", None, text.replace("BODY", BODY)) for text in JSON_PAYLOADS
    ]
    requests += [("predict", None, None), ("check_drift_retrain", None, None)]
    for row in rng.sample(readings, 80):
        requests.append(
            ("predict", None, json.dumps({name: row[name] for name in FEATURES}))
        )
    times = [at(), at(), at(days=-1), at(days=-30), at(30, -3), at(days=-5), at(days=2)]
    rows = [
        dict(
            request_id=i,
            received_at=rng.choice(times),
            route=route,
            argument=text,
            body=body,
        )
        for i, (route, text, body) in enumerate(requests)
    ]
    predict_template = dict(rows[0], route="predict", argument=None)
    adversarial_rows = [
        dict(predict_template, request_id=i, body=text.replace("BODY", BODY))
        for i, text in enumerate(ADVERSARIAL_PAYLOADS, len(rows))
    ]
    return rows + rng.sample(rows, 30) + adversarial_rows


def _generate_samples(rng):
    rows = []
    for metric in (*GAUGES, *COUNTERS):
        for labels in LABEL_SETS:
            seconds, count = -240, 0
            for _ in range(rng.choice([1, 14, 14, 14])):
                seconds += rng.choice([0, 10, 10, 10, 20, 20, 20, 60, 300])
                count = rng.choice([0, count, count, count]) + rng.randrange(50)
                value = rng.choice(GAUGES[metric]) if metric in GAUGES else count
                entries = [*labels.items(), ("partition", rng.choice(["", None]))]
                rng.shuffle(entries)
                rows.append(
                    dict(
                        metric=metric,
                        labels=entries,
                        ts=at(seconds),
                        value=_maybe_corrupt(rng, value),
                    )
                )
    return rows + rng.sample(rows, 100)


def _generate_panels():
    broker_totals = [{"label": "topic", "equal": True, "value": ""}]
    exclude_broker_2 = [{"label": "instance", "equal": False, "value": "broker-2"}]
    bands = {"band_names": ["green", "amber", "red"], "band_limits": [500.0, 600.0]}
    counter_panels = [
        make_panel(
            "more_bytes_in_total", kind, seconds, legend_labels=["instance", "topic"]
        )
        for kind in ("latest", "increase", "rate", "instant_rate")
        for seconds in (20, 60, 90, 300, 3600)
    ]
    return counter_panels + [
        make_panel(
            "messages_in_total", "rate", matchers=broker_totals, selectors=["instance"]
        ),
        make_panel("log_size_bytes", selectors=["topic"]),
        make_panel("jvm_threads", selectors=["job"]),
        make_panel(
            "request_time_ms", combine="mean", matchers=exclude_broker_2, **bands
        ),
        make_panel("partition_replicas", combine="count", at_most=1.0),
        make_panel(
            "broker_leader_count", divisor_metric="broker_partition_count", factor=100.0
        ),
        make_panel("up", divisor_metric="up"),
        make_panel("driver_heap_used_bytes", factor=-2.0, shift=100.0),
    ]


def _generate_models(rng):
    runs, scalers, nodes = [], [], []
    model_specs = [("007", 60, 64, 0.02), ("b", 12, 2, None), ("c", 9, 99, 0.05)]
    for model_id, n_estimators, sample_size, contamination in model_specs:
        feature_matrix = naive.to_feature_matrix(
            generate_normal_readings(rng, sample_size)
        )
        runs.append(
            {
                "model_id": model_id,
                "run_name": f"run {model_id}",
                "started_at": at(days=-20),
                "ended_at": at(9, days=-20),
                "n_estimators": n_estimators,
                "contamination": contamination,
                "random_state": n_estimators,
                "sample_size": sample_size,
                "threshold": 0.58,
            }
        )
        for feature, column in zip(FEATURES, feature_matrix.T):
            scaler = {"feature": feature, "mean": column.mean(), "scale": column.std()}
            scalers.append({"model_id": model_id, **scaler})
        for node in naive.grow_forest(
            naive.standardize(feature_matrix), n_estimators, rng
        ):
            if node["node_no"] > 3 and rng.random() < 0.03:
                node[rng.choice(["feature_index", "split"])] = None
            nodes.append({"model_id": model_id, **node})
    # The third promotion is backdated to before the second.
    history = [
        ("c", at(days=-5)),
        ("007", at(days=-1)),
        ("b", at(days=-2)),
        ("c", at()),
    ]
    promotions = [
        {"promotion_id": 10 * i, "model_id": model_id, "promoted_at": time}
        for i, (model_id, time) in enumerate(history)
    ]
    return {
        "model_runs": runs,
        "model_scalers": scalers,
        "model_nodes": nodes,
        "model_promotions": promotions,
    }
