"""DuckDB SQL equivalents of the final results of :mod:`spendsort.queries.streams`."""

from spendsort.queries.classifiers_sql import NAIVE_BAYES_MODEL
from spendsort.queries.runs_sql import STEP_REPORT
from spendsort.queries.scoring_sql import NAIVE_BAYES_LINE_SCORES, WITH_SCORES
from spendsort.queries.text_sql import WITH_VOCABULARY

SCORE_STREAM = NAIVE_BAYES_LINE_SCORES

UPSERT_LATEST_PREDICTIONS = f"""{WITH_SCORES}
SELECT transaction_id, line_id, run_id, probability, predicted AS category_l4
FROM scoring_items JOIN line_scores USING (line_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entered_at DESC NULLS LAST, line_id DESC) = 1"""

RETRAIN_STREAM = f"SELECT category_l4, term, term_count, log_likelihood, log_prior FROM ({NAIVE_BAYES_MODEL})"

VOCABULARY_STREAM = f"""{WITH_VOCABULARY}
SELECT term, count(*) AS cf, count(DISTINCT item_id) AS df, min(added_at) AS first_seen,
    list(added_at ORDER BY added_at)[2] AS qualified_at
FROM item_terms GROUP BY term HAVING count(*) >= 2"""

UNSEEN_TERMS_STREAM = f"""{WITH_VOCABULARY}
SELECT (entered_at AT TIME ZONE 'UTC')::DATE AS entry_date, count(DISTINCT line_id) AS n_lines, count(term) AS n_terms,
    count(term) - count(term_id) AS n_unseen,
    count(DISTINCT line_id) - count(DISTINCT line_id) FILTER (term_id IS NOT NULL) AS n_blind,
    (count(term) - count(term_id)) / nullif(count(term), 0) AS unseen_share
FROM scoring_items LEFT JOIN (SELECT line_id, term FROM line_terms) USING (line_id) LEFT JOIN vocabulary USING (term)
WHERE entered_at IS NOT NULL
GROUP BY entry_date"""

FILE_MANIFEST_STREAM = """
SELECT folder, file_name, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    arg_max(modified_at, polled_at) AS modified_at, arg_max_null(size_bytes, polled_at) AS size_bytes,
    count(DISTINCT (modified_at, size_bytes)) AS n_versions,
    max(polled_at) = max(max(polled_at)) OVER (PARTITION BY folder) AS is_present
FROM folder_listings GROUP BY folder, file_name"""

STEP_REPORT_STREAM = f"SELECT * EXCLUDE (run_date) FROM ({STEP_REPORT})"
