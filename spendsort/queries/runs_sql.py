"""DuckDB SQL equivalents of :mod:`spendsort.queries.runs`."""


def _parse_timestamp_sql(column: str) -> str:
    iso_8601 = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({column}, '{iso_8601}') THEN try_cast({column} AS TIMESTAMPTZ) END"


RUN_DATE = (
    f"({_parse_timestamp_sql('job_runs.start_time_utc')} AT TIME ZONE 'UTC')::DATE"
)

WITH_STEPS = f"""
WITH typed AS (
    SELECT DISTINCT *, {_parse_timestamp_sql("start_time_utc")} AS start_time, {_parse_timestamp_sql("end_time_utc")} AS end_time,
        CASE WHEN error IS NULL THEN 'No error' ELSE error.error.message END AS error_text
    FROM step_runs),
steps AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY start_time NULLS LAST, step_run_id))::INT AS step_id,
        count(*) OVER (PARTITION BY run_id) AS n_steps
    FROM typed),
reported AS (
    SELECT steps.*, workspace, display_name, {RUN_DATE} AS run_date,
        CASE WHEN step_id = 1 THEN 'Data Preprocessing' WHEN process = 'Training' THEN 'Training' ELSE 'Predict' END
            AS step_name
    FROM steps JOIN job_runs USING (run_id)
    WHERE step_id = 1 OR (step_id = 2 AND n_steps = 3))"""

STEP_REPORT = f"""{WITH_STEPS}
SELECT run_id, step_run_id, step_id, step_name, start_time, end_time, error_text, status, run_date FROM reported"""

NAMED_STEP_REPORT = f"""{WITH_STEPS}
SELECT run_id AS parent_run_id, display_name AS run_name, step_run_id AS run_id, step_id, step_name,
    start_time_utc, end_time_utc, error_text, status
FROM reported"""

NUMBER_STEPS = f"""{WITH_STEPS}
SELECT step_run_id, run_id, step_id, n_steps, start_time, end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, status
FROM steps"""

STEP_FAILURE_SUMMARY = f"""{WITH_STEPS},
top_errors AS (
    SELECT workspace, step_name, error_text AS top_error
    FROM reported WHERE status = 'Failed' AND error_text <> 'No error'
    GROUP BY workspace, step_name, error_text
    QUALIFY row_number() OVER (PARTITION BY workspace, step_name ORDER BY count(*) DESC, error_text) = 1)
SELECT workspace, step_name, count(*) AS n_steps, count(*) FILTER (status = 'Failed') AS n_failed, top_error
FROM reported LEFT JOIN top_errors USING (workspace, step_name)
GROUP BY ALL"""

MODEL_LINEAGE = f"""{WITH_STEPS},
models AS (
    SELECT workspace, row_number() OVER (PARTITION BY workspace ORDER BY end_time, run_id) AS version_no,
        run_id AS training_run_id, end_time AS model_time
    FROM steps JOIN job_runs USING (run_id)
    WHERE process = 'Training' AND step_id = 2 AND status = 'Finished' AND end_time IS NOT NULL)
SELECT run_id, job_runs.workspace, version_no, training_run_id, model_time
FROM job_runs LEFT JOIN models ON models.workspace = job_runs.workspace AND model_time <= {_parse_timestamp_sql("start_time_utc")}
WHERE process IS DISTINCT FROM 'Training'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY version_no DESC) = 1"""

_WITH_LATEST_VALUES = r"""
WITH latest AS (
    SELECT run_id, metric_name, replace(metric_value, '%', 'e-2')::DOUBLE AS number
    FROM run_metrics WHERE regexp_full_match(metric_value, '-?[0-9]+(\.[0-9]+)?%?')
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, number DESC) = 1)"""

RUN_METRICS_TABLE = f"""{_WITH_LATEST_VALUES}
SELECT run_id, {RUN_DATE} AS run_date,
    max(number) FILTER (metric_name = 'Number of features') AS n_features,
    max(number) FILTER (metric_name = 'RF Accuracy') AS rf_accuracy,
    max(number) FILTER (metric_name = 'SVM Accuracy') AS svm_accuracy,
    max(number) FILTER (metric_name = 'NB Accuracy') AS nb_accuracy,
    max(number) FILTER (metric_name = 'XGB Accuracy') AS xgb_accuracy,
    max(number) FILTER (metric_name = 'Accuracy') AS accuracy,
    max(number) FILTER (metric_name = 'R2 Score') AS r2,
    max(number) FILTER (metric_name = 'MAE') AS median_abs_error
FROM (SELECT DISTINCT run_id FROM run_metrics) LEFT JOIN latest USING (run_id) LEFT JOIN job_runs USING (run_id)
GROUP BY ALL"""

BEST_MODEL_PER_RUN = f"""{_WITH_LATEST_VALUES},
candidates AS (
    SELECT run_id, model, place, number, max(number) OVER (PARTITION BY run_id) AS best
    FROM latest JOIN (VALUES ('RF', 1), ('SVM', 2), ('NB', 3), ('XGB', 4)) AS models(model, place)
        ON metric_name = model || ' Accuracy')
SELECT run_id, arg_min(model, place) FILTER (number = best) AS best_model, best AS accuracy,
    count(*) AS n_candidates, count(*) FILTER (number = best) AS n_tied
FROM candidates GROUP BY run_id, best"""
