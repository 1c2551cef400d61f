"""Queries that apply and evaluate the saved models."""

from pyspark.sql import DataFrame, SparkSession

from floorwatch.models import evaluation, scoring, serving
from floorwatch.models.forest import ForestSettings
from floorwatch.models.scaler import standardize
from floorwatch.models.store import ModelStore
from floorwatch.operators.balance import spread
from floorwatch.operators.readings import label_predictions
from floorwatch.plans import backups, maintenance
from floorwatch.queries.inputs import (
    RECORD_DATE_SQL,
    USABLE_READING_SQL,
    read_training_snapshot,
    read_stored_readings,
)
from floorwatch.schemas import FEATURES, READING_COLUMNS, READING_KEY
from floorwatch.sources.dataset import read_table, table_path
from floorwatch.sources.scratch import create_scratch_folder
from floorwatch.sources.snapshots import read_snapshot

_POINT = "humidity, noise_level, temperature"
_ACTIVE_MODEL = "(SELECT arg_max(model_id, promotion_id) FROM model_promotions)"
_FIRST_MODEL = "(SELECT first(model_id ORDER BY started_at, model_id) FROM model_runs)"
_SCALERS = """scalers AS (
    SELECT model_id, list(mean ORDER BY feature) AS means, list(scale ORDER BY feature) AS scales
    FROM model_scalers GROUP BY model_id
)"""
_EXPECTED_DEPTH = (
    "if({0} > 2, 2 * (ln({0} - 1) + 0.5772156649) - 2 * ({0} - 1) / {0}, {0} - 1)"
)
# Traverses every tree for each row of `points`, which must have the features and model id (`judge`).
_SCORES = f"""{_SCALERS}, standardised AS MATERIALIZED (
    SELECT row_number() OVER () AS point, judge, {_POINT},
           [(x - means[i]) / scales[i] FOR x, i IN [{_POINT}]] AS z
    FROM (SELECT DISTINCT judge, {_POINT} FROM points WHERE {USABLE_READING_SQL})
    JOIN scalers ON judge = model_id
), walk AS (
    SELECT point, model_id, tree_no, node_no, 0 AS depth, NULL::DOUBLE AS path_length
    FROM standardised JOIN model_nodes ON judge = model_id AND node_no = 1
    UNION ALL
    SELECT point, model_id, tree_no, 2 * node_no + (z[feature_index + 1] > split)::INT, depth + 1,
           depth + {_EXPECTED_DEPTH.format("size")}
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN standardised USING (point)
), paths AS (
    SELECT point, tree_no, threshold, path_length / {_EXPECTED_DEPTH.format("sample_size")} AS ratio
    FROM walk JOIN model_runs USING (model_id) WHERE node_no IS NULL
), scores AS MATERIALIZED (
    SELECT *, anomaly_score > threshold AS flagged FROM standardised JOIN (
        SELECT point, threshold, pow(2, -avg(ratio ORDER BY tree_no)) AS anomaly_score
        FROM paths GROUP BY ALL) USING (point)
)"""


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all readings with the active model's saved scaler."""
    store = ModelStore(spark, data_dir)
    model_id = store.active_model_id()
    standardized_df = standardize(
        read_stored_readings(spark, data_dir), store.load_scaler(model_id)
    )
    return scoring.tag_model_version(standardized_df, model_id).drop(
        *FEATURES, "is_outlier"
    )


STANDARDIZE_READINGS_SQL = f"""
WITH {_SCALERS}, standardised AS (
    SELECT station_id, record_time, scalers.model_id,
           [if(isfinite(x), (x - means[i]) / scales[i], NULL) FOR x, i IN [{_POINT}]] AS z
    FROM scored_readings JOIN scalers ON scalers.model_id = {_ACTIVE_MODEL}
)
SELECT * EXCLUDE (z), z[1] AS z_humidity, z[2] AS z_noise_level, z[3] AS z_temperature
FROM standardised
"""


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's anomaly score, prediction and label with the active model."""
    model = ModelStore(spark, data_dir).load_model()
    scored_df = scoring.anomaly_scores(
        spread(read_stored_readings(spark, data_dir)), model
    )
    return label_predictions(scored_df).select(
        *READING_KEY, "model_id", "anomaly_score", "is_outlier", "label"
    )


ANOMALY_SCORES_SQL = f"""
WITH RECURSIVE points AS (SELECT *, {_ACTIVE_MODEL} AS judge FROM scored_readings), {_SCORES}
SELECT station_id, record_time, judge AS model_id, anomaly_score, flagged AS is_outlier,
       CASE flagged WHEN true THEN 'Outlier' WHEN false THEN 'Normal' END AS label
FROM points LEFT JOIN scores USING (judge, {_POINT})
"""


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged prediction request and score it with the model active at the time."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return serving.predict_requests(requests_df, ModelStore(spark, data_dir))


def rescore_history_to_backup(
    spark: SparkSession, data_dir: str, model_id: str = ""
) -> DataFrame:
    """Rescore the snapshot with `model_id` (default: the first model) and return its CSV backup."""
    store = ModelStore(spark, data_dir)
    backup_path = backups.rescore_history_to_backup(
        spark,
        table_path(data_dir, "training_snapshot"),
        store,
        model_id or store.first_model_id(),
        create_scratch_folder(spark, "backup"),
        snapshot_format="parquet",
    )
    return read_snapshot(spark, backup_path)


RESCORE_HISTORY_TO_BACKUP_SQL = f"""
WITH RECURSIVE points AS (SELECT *, {_FIRST_MODEL} AS judge FROM training_snapshot), {_SCORES}
SELECT station_id, record_time, {_POINT}, flagged AS is_outlier, scores.judge AS model_id
FROM training_snapshot LEFT JOIN scores USING ({_POINT})
"""


def rescore_stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the table with every usable reading scored by the active model."""
    output_dir = create_scratch_folder(spark, "table")
    table = maintenance.build_scored_table(
        read_stored_readings(spark, data_dir), output_dir
    )
    maintenance.rescore_stale_readings(table, ModelStore(spark, data_dir).load_model())
    return table.rows().select(*READING_COLUMNS)


RESCORE_STALE_READINGS_SQL = f"""
WITH RECURSIVE points AS (
    SELECT *, if(is_outlier IS NULL OR model_id IS DISTINCT FROM {_ACTIVE_MODEL},
                 {_ACTIVE_MODEL}, NULL) AS judge
    FROM scored_readings
), {_SCORES}
SELECT station_id, record_time, {_POINT}, coalesce(flagged, is_outlier) AS is_outlier,
       coalesce(scores.judge, model_id) AS model_id
FROM points LEFT JOIN scores USING (judge, {_POINT})
"""


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score threshold and flagged training row count for several contamination values."""
    model = ModelStore(spark, data_dir).load_model()
    contaminations = (0.00125, 0.005, 0.01, None)
    return evaluation.calibrate_threshold(
        read_training_snapshot(spark, data_dir), model, contaminations
    )


CALIBRATE_THRESHOLD_SQL = f"""
WITH RECURSIVE points AS (SELECT *, {_ACTIVE_MODEL} AS judge FROM training_snapshot), {_SCORES},
training AS (SELECT anomaly_score FROM points JOIN scores USING (judge, {_POINT})),
cuts AS (
    SELECT unnest(['0.00125', '0.005', '0.01', 'auto']) AS contamination,
           unnest(quantile_cont(anomaly_score, [0.99875, 0.995, 0.99]) || [0.5]) AS threshold,
           count(*) AS training_rows
    FROM training
)
SELECT contamination, threshold,
       (SELECT count(*) FROM training WHERE anomaly_score > threshold) AS flagged, training_rows
FROM cuts
"""


def approx_score_threshold(
    spark: SparkSession,
    data_dir: str,
    contamination: float = ForestSettings.contamination,
) -> DataFrame:
    """Estimate the outlier threshold in one pass over all readings, within 1% of the flagged count."""
    model = ModelStore(spark, data_dir).load_model()
    readings_df = spread(read_stored_readings(spark, data_dir))
    return evaluation.approx_score_threshold(readings_df, model, contamination)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the active and previously active models, per station."""
    store = ModelStore(spark, data_dir)
    current_model = store.load_model()
    previous_model = store.load_model(store.previous_model_id())
    readings_df = spread(read_stored_readings(spark, data_dir))
    return evaluation.compare_model_versions(readings_df, current_model, previous_model)


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH RECURSIVE compared AS (
    SELECT *, (SELECT list(model_id ORDER BY promotion_id DESC)[:2] FROM model_promotions) AS judges
    FROM scored_readings
), points AS (SELECT *, unnest(judges) AS judge FROM compared), {_SCORES}
SELECT station_id, count(*) AS readings, count(*) FILTER (a.flagged AND b.flagged) AS both_flag,
       count(*) FILTER (a.flagged > b.flagged) AS only_current,
       count(*) FILTER (a.flagged < b.flagged) AS only_previous,
       avg(abs(a.anomaly_score - b.anomaly_score)) AS mean_score_gap
FROM compared JOIN scores a USING ({_POINT}) JOIN scores b USING ({_POINT})
WHERE a.judge = judges[1] AND b.judge = judges[-1] GROUP BY station_id
"""


def forest_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scores and predictions change when using subsets of the first model's trees."""
    store = ModelStore(spark, data_dir)
    model = store.load_model(store.first_model_id())
    training_df = spread(read_training_snapshot(spark, data_dir))
    return evaluation.forest_size_convergence(
        training_df, model, (10, 50, 100, 250, 500)
    )


FOREST_SIZE_CONVERGENCE_SQL = f"""
WITH RECURSIVE points AS (SELECT *, {_FIRST_MODEL} AS judge FROM training_snapshot), {_SCORES},
smaller AS (
    SELECT point, trees, pow(2, -avg(ratio)) AS score
    FROM paths JOIN unnest([10, 50, 100, 250, 500]) AS sizes(trees) ON tree_no < trees GROUP BY ALL
)
SELECT trees, avg(abs(score - anomaly_score)) AS mean_score_gap,
       max(abs(score - anomaly_score)) AS max_score_gap,
       count(*) FILTER (score > threshold) AS flagged,
       count(*) FILTER ((score > threshold) <> scores.flagged) AS changed_verdicts
FROM points JOIN scores USING (judge, {_POINT}) JOIN smaller USING (point) GROUP BY trees
"""


def planted_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the active model's recall on injected sensor faults of varying magnitude."""
    model = ModelStore(spark, data_dir).load_model()
    return evaluation.planted_anomaly_recall(
        spread(read_training_snapshot(spark, data_dir)), model, (-4, 2, 4)
    )


def stale_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored predictions per day by whether they came from the model active at the time."""
    return serving.stale_model_audit(
        read_stored_readings(spark, data_dir), ModelStore(spark, data_dir)
    )


STALE_MODEL_AUDIT_SQL = f"""
WITH judged AS (
    SELECT *, coalesce((SELECT arg_max(p.model_id, promotion_id) FROM model_promotions p
                        WHERE promoted_at <= record_time), {_FIRST_MODEL}) AS expected_model_id
    FROM scored_readings WHERE is_outlier IS NOT NULL
)
SELECT {RECORD_DATE_SQL} AS record_date, expected_model_id,
       CASE WHEN model_id IS NULL THEN 'untagged' WHEN started_at IS NULL THEN 'unknown'
            WHEN model_id = expected_model_id THEN 'current' ELSE 'stale' END AS status,
       count(*) AS readings, count(*) FILTER (is_outlier) AS outliers
FROM judged LEFT JOIN model_runs USING (model_id) GROUP BY ALL
"""


def verdict_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored predictions that each saved model reproduces after reloading."""
    readings_df = spread(read_stored_readings(spark, data_dir))
    return serving.verdict_reproducibility(readings_df, ModelStore(spark, data_dir))


VERDICT_REPRODUCIBILITY_SQL = f"""
WITH RECURSIVE points AS (
    SELECT *, model_id AS judge FROM scored_readings WHERE is_outlier IS NOT NULL
), {_SCORES}
SELECT model_id, count(*) AS readings, count(*) FILTER (is_outlier = flagged) AS reproduced,
       count(*) FILTER (is_outlier > flagged) AS only_stored,
       count(*) FILTER (is_outlier < flagged) AS only_reloaded
FROM points JOIN scores USING (judge, {_POINT}) GROUP BY model_id
"""


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the largest absolute z-score for each stored outlier."""
    return serving.explain_anomalies(
        read_stored_readings(spark, data_dir), ModelStore(spark, data_dir)
    )


EXPLAIN_ANOMALIES_SQL = f"""
WITH deviations AS (
    SELECT station_id, record_time, feature AS top_feature, value AS top_value,
           (value - mean) / scale AS top_z
    FROM (FROM scored_readings UNPIVOT (value FOR feature IN ({_POINT})))
    JOIN model_scalers USING (model_id, feature) WHERE isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, record_time ORDER BY abs(top_z) DESC, feature) = 1
)
SELECT station_id, record_time, top_feature, top_value, top_z
FROM scored_readings LEFT JOIN deviations USING (station_id, record_time) WHERE is_outlier
"""
