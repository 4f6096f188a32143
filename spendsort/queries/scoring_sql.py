"""DuckDB SQL equivalents of :mod:`spendsort.queries.scoring`."""

from spendsort.queries.classifiers_sql import WITH_NAIVE_BAYES, predictions
from spendsort.queries.runs_sql import RUN_DATE

WITH_SCORES = f"""{WITH_NAIVE_BAYES},
cases AS (SELECT 1 AS model, line_id FROM scoring_items),
line_scores AS {predictions("cases", "line_terms", "line_id")},
batch_scores AS {predictions("cases", "kept_line_terms", "line_id")}"""

NAIVE_BAYES_SCORES = f"""{WITH_SCORES}
SELECT line_id, transaction_id, probability, predicted AS category_l4
FROM scoring_items JOIN batch_scores USING (line_id)"""

NAIVE_BAYES_LINE_SCORES = f"""{WITH_SCORES}
SELECT line_id, run_id, transaction_id, probability, predicted AS category_l4
FROM scoring_items JOIN line_scores USING (line_id)"""

PIPELINE_MODEL_SCORES = NAIVE_BAYES_LINE_SCORES

CONFIDENCE_BY_CATEGORY = f"""{WITH_SCORES}
SELECT run_id, predicted AS category_l4, count(*) AS n_lines, count(*) FILTER (n_known = 0) AS n_blind,
    avg(probability) AS mean_probability, min(probability) AS min_probability
FROM scoring_items JOIN batch_scores USING (line_id)
GROUP BY ALL"""

RUN_THRESHOLD_EFFECT = f"""{WITH_SCORES}
SELECT run_id, count(*) AS n_lines, count(*) FILTER (batched.n_known < alone.n_known) AS n_pruned,
    count(*) FILTER (batched.predicted <> alone.predicted) AS n_changed
FROM scoring_items JOIN batch_scores AS batched USING (line_id) JOIN line_scores AS alone USING (line_id)
GROUP BY run_id"""

PREDICTION_HISTORY = f"""
WITH runs AS (
    SELECT run_id, {RUN_DATE} AS run_date, count(*) AS n_lines, count(DISTINCT transaction_id) AS n_transactions
    FROM scoring_items LEFT JOIN job_runs USING (run_id) GROUP BY ALL)
SELECT 'history' AS copy_kind, * FROM runs
UNION ALL
SELECT 'latest', * FROM runs WHERE run_id = (SELECT arg_max(run_id, line_id) FROM scoring_items)"""
