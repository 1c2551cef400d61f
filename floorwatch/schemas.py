"""Column names and schemas of every table the library reads or writes."""

FEATURES = ("humidity", "noise_level", "temperature")
READING_KEY = ("station_id", "record_time")
READING_COLUMNS = (*READING_KEY, *FEATURES, "is_outlier", "model_id")
NODE_COLUMNS = ("tree_no", "node_no", "feature_index", "split", "size")

FEATURE_FIELDS = ", ".join(f"{feature} double" for feature in FEATURES)

READINGS_SCHEMA = (
    f"station_id string, record_time timestamp, {FEATURE_FIELDS}, "
    "is_outlier boolean, model_id string"
)
STREAMED_READINGS_SCHEMA = f"msg_offset bigint, {READINGS_SCHEMA}"
WRITES_SCHEMA = f"{READINGS_SCHEMA}, write_id bigint"
# A stored reading retains its source message offset or write ID.
STORED_READINGS_SCHEMA = f"{STREAMED_READINGS_SCHEMA}, write_id bigint"
MESSAGES_SCHEMA = "msg_offset bigint, sent_at timestamp, value binary"
REJECTED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, reject_reason string"
ACCEPTED_MESSAGES_SCHEMA = (
    f"msg_offset bigint, sent_at timestamp, station_id string, {FEATURE_FIELDS}"
)
BACKUP_LINES_SCHEMA = "line_no bigint, line string"
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, route string, argument string, body string"
METRIC_SAMPLES_SCHEMA = (
    "metric string, labels map<string,string>, ts timestamp, value double"
)
DASHBOARD_PANELS_SCHEMA = (
    "panel string, measure string, metric string, "
    "matchers array<struct<label: string, equal: boolean, value: string>>, "
    "kind string, window_seconds int, at_most double, legend_labels array<string>, combine string, "
    "divisor_metric string, factor double, shift double, "
    "band_names array<string>, band_limits array<double>, selectors array<string>"
)

NODES_SCHEMA = (
    "tree_no bigint, node_no bigint, feature_index int, split double, size int"
)
MODEL_NODES_SCHEMA = f"model_id string, {NODES_SCHEMA}"
MODEL_SCALERS_SCHEMA = "model_id string, feature string, mean double, scale double"
MODEL_PROMOTIONS_SCHEMA = "promotion_id bigint, model_id string, promoted_at timestamp"
# Runs recorded by other tools may omit the columns after `threshold`, which are then read as null.
MODEL_RUNS_SCHEMA = (
    "model_id string, run_name string, started_at timestamp, ended_at timestamp, "
    "n_estimators int, contamination double, random_state int, sample_size int, threshold double, "
    "max_samples int, features array<string>, signature string, input_example array<double>, "
    "params map<string,string>, metrics map<string,double>, summary string"
)
