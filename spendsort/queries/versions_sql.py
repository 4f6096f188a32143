"""DuckDB SQL equivalents of :mod:`spendsort.queries.versions`."""

from spendsort.queries.classifiers_sql import predictions, naive_bayes_ctes

_QUARTER = "date_trunc('quarter', added_at AT TIME ZONE 'UTC')::DATE"
_VERSIONS = f"""(
    SELECT (row_number() OVER (ORDER BY quarter_start))::INT AS version_no, quarter_start
    FROM (SELECT DISTINCT {_QUARTER} AS quarter_start FROM labelled_items))"""
_TERMS_UP_TO_EACH_QUARTER = f"SELECT version_no AS model, * FROM {_VERSIONS} JOIN item_terms ON {_QUARTER} <= quarter_start"

DATASET_VERSIONS = f"""
SELECT version_no, quarter_start, count(*) AS n_items, count(item_description) AS n_described,
    count(DISTINCT category_l4) AS n_categories, coalesce(sum(strlen(item_description)), 0)::BIGINT AS n_bytes,
    version_no = max(version_no) OVER () AS is_default
FROM {_VERSIONS} JOIN labelled_items ON {_QUARTER} <= quarter_start
GROUP BY version_no, quarter_start"""

MODEL_VERSIONS = f"""{naive_bayes_ctes(_TERMS_UP_TO_EACH_QUARTER)},
cases AS (SELECT model, line_id FROM model_sizes, scoring_items)
SELECT model AS version_no, predicted AS category_l4, count(*) AS n_lines, n_features, n_examples
FROM {predictions("cases", "line_terms", "line_id")} JOIN model_sizes USING (model)
GROUP BY ALL"""
