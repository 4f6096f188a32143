"""DuckDB SQL equivalents of :mod:`spendsort.queries.text`, and CTEs shared with other SQL queries."""


def terms_subquery(table: str) -> str:
    """Build a subquery with one row per term occurrence in ``item_description``; ``place`` is its token position."""
    return rf"""(
        SELECT * EXCLUDE (token), regexp_replace(token, '[^a-z]+', '', 'g') AS term
        FROM (
            SELECT * EXCLUDE (tokens, item_description),
                unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
            FROM (SELECT *, regexp_split_to_array(lower(item_description), '[ \t\n\x0B\f\r]') AS tokens FROM {table}))
        WHERE token NOT IN (SELECT word FROM stop_words) AND regexp_matches(token, '[a-z]'))"""


WITH_VOCABULARY = f"""
WITH item_terms AS {terms_subquery("labelled_items")},
line_terms AS {terms_subquery("scoring_items")},
frequencies AS (SELECT term, count(*) AS cf, count(DISTINCT item_id) AS df FROM item_terms GROUP BY term),
vocabulary AS (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id FROM frequencies WHERE cf >= 2),
run_vocabulary AS (SELECT run_id, term FROM line_terms GROUP BY ALL HAVING count(*) >= 2),
kept_line_terms AS (SELECT * FROM line_terms SEMI JOIN run_vocabulary USING (run_id, term))"""

WHITESPACE_TERMS = f"""{WITH_VOCABULARY}
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY place))::INT AS term_no, term FROM item_terms"""

TERM_COUNTS = f"""{WITH_VOCABULARY}
SELECT line_id, term, run_id, count(*) AS tf FROM line_terms GROUP BY ALL"""

FIT_VOCABULARY = f"""{WITH_VOCABULARY}
SELECT term, term_id,
    CASE WHEN df >= 2 THEN row_number() OVER (PARTITION BY df >= 2 ORDER BY term) - 1 END::INT AS df_term_id, cf, df
FROM vocabulary"""

RARE_TERMS = f"""{WITH_VOCABULARY}
SELECT term, item_id, category_l4 FROM item_terms ANTI JOIN vocabulary USING (term)"""

TOP_TERMS_VOCABULARY = f"""{WITH_VOCABULARY}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, (row_number() OVER ranked)::INT AS frequency_rank,
    cf, sum(cf) OVER ranked / (SELECT count(*) FROM item_terms) AS covered_share
FROM (SELECT term, cf FROM vocabulary ORDER BY cf DESC, term LIMIT 512)
WINDOW ranked AS (ORDER BY cf DESC, term)"""

VOCABULARY_DRIFT = f"""{WITH_VOCABULARY}
SELECT run_id, n_lines, count(term_id) AS n_shared, (SELECT count(*) FROM vocabulary) - count(term_id) AS n_missing,
    count(term) - count(term_id) AS n_extra
FROM (SELECT run_id, count(*) AS n_lines FROM scoring_items GROUP BY run_id)
LEFT JOIN run_vocabulary USING (run_id) LEFT JOIN vocabulary USING (term)
GROUP BY run_id, n_lines"""

VOCABULARY_DIFFERENCES = f"""{WITH_VOCABULARY}
SELECT term, CASE WHEN cf >= 2 THEN 'missing' ELSE 'extra' END AS side,
    coalesce(cf, 0) AS training_cf, coalesce(n, 0) AS scoring_cf
FROM frequencies FULL JOIN (SELECT term, count(*) AS n FROM line_terms GROUP BY term) USING (term)
WHERE (coalesce(cf, 0) >= 2) <> (coalesce(n, 0) >= 2)"""

FEATURE_COUNTS_BY_THRESHOLD = f"""{WITH_VOCABULARY},
cells AS (SELECT DISTINCT item_id, term, cf, df FROM item_terms JOIN frequencies USING (term)),
rules AS (SELECT counted_by, unnest(range(1, 11))::INT AS min_count FROM (VALUES ('cf'), ('df')) AS ways(counted_by))
SELECT counted_by, min_count, count(DISTINCT term) AS n_features, count(term) AS n_cells,
    count(DISTINCT item_id) AS n_items
FROM rules LEFT JOIN cells ON CASE counted_by WHEN 'cf' THEN cf ELSE df END >= min_count
GROUP BY ALL"""
