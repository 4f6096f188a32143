"""DuckDB SQL equivalents of :mod:`spendsort.queries.classifiers`, plus shared naive Bayes CTEs."""

from spendsort.queries.text_sql import WITH_VOCABULARY


def naive_bayes_ctes(training_terms_sql: str) -> str:
    """Build CTEs that fit naive Bayes for each ``model`` in a query over ``item_terms``."""
    return f"""{WITH_VOCABULARY},
training_terms AS ({training_terms_sql}),
model_terms AS (SELECT model, term FROM training_terms GROUP BY ALL HAVING count(*) >= 2),
priors AS (
    SELECT model, category_l4, count(DISTINCT item_id) AS n_examples,
        ln(count(DISTINCT item_id) / sum(count(DISTINCT item_id)) OVER (PARTITION BY model)) AS log_prior
    FROM training_terms WHERE category_l4 IS NOT NULL GROUP BY model, category_l4),
term_counts AS (
    SELECT model, category_l4, term, count(item_id) AS term_count
    FROM priors JOIN model_terms USING (model) LEFT JOIN training_terms USING (model, category_l4, term) GROUP BY ALL),
likelihoods AS (
    SELECT *, ln((term_count + 1e-10) / (sum(term_count) OVER own + count(*) OVER own * 1e-10)) AS log_likelihood
    FROM term_counts WINDOW own AS (PARTITION BY model, category_l4)),
model_sizes AS (
    SELECT model, (SELECT count(*) FROM model_terms WHERE model = priors.model) AS n_features,
        sum(n_examples)::BIGINT AS n_examples
    FROM priors GROUP BY model)"""


def predictions(examples_table: str, terms_table: str, key: str) -> str:
    """Build a subquery of ``predicted``, ``probability`` and ``n_known`` per model and key in ``examples_table``."""
    return f"""(
        SELECT model, {key}, min(category_l4) FILTER (score >= best + 1e-14 * best) AS predicted,
            1 / sum(exp(score - best)) AS probability, max(n_known) AS n_known
        FROM (
            SELECT model, {key}, category_l4, count(log_likelihood) AS n_known,
                log_prior + coalesce(sum(log_likelihood), 0) AS score,
                max(score) OVER (PARTITION BY model, {key}) AS best
            FROM (SELECT model, {key} FROM {examples_table}) JOIN priors USING (model)
            LEFT JOIN (SELECT {key}, term FROM {terms_table}) USING ({key})
            LEFT JOIN likelihoods USING (model, category_l4, term)
            GROUP BY model, {key}, category_l4, log_prior)
        GROUP BY ALL)"""


WITH_NAIVE_BAYES = naive_bayes_ctes("SELECT 1 AS model, * FROM item_terms")

NAIVE_BAYES_MODEL = f"""{WITH_NAIVE_BAYES}
SELECT category_l4, term, n_examples, term_count, log_prior, log_likelihood
FROM likelihoods JOIN priors USING (model, category_l4)"""

_MONTH = "date_trunc('month', added_at AT TIME ZONE 'UTC')::DATE"
_TERMS_BEFORE_EACH_MONTH = f"""
    SELECT * FROM (SELECT DISTINCT {_MONTH} AS model FROM labelled_items) JOIN item_terms ON {_MONTH} < model"""

ACCURACY_BY_RETRAINING = f"""{naive_bayes_ctes(_TERMS_BEFORE_EACH_MONTH)},
examples AS (SELECT DISTINCT {_MONTH} AS model, item_id, category_l4 FROM item_terms WHERE category_l4 IS NOT NULL)
SELECT model AS month_start, n_features, n_examples AS n_train, count(*) AS n_test,
    count(*) FILTER (predicted = category_l4) AS n_correct, avg((predicted = category_l4)::INT) AS accuracy
FROM {predictions("examples", "item_terms", "item_id")}
JOIN examples USING (model, item_id) JOIN model_sizes USING (model)
GROUP BY ALL"""
