"""DuckDB SQL equivalents of :mod:`spendsort.queries.matrices`."""

from spendsort.queries.text_sql import WITH_VOCABULARY

PREPARE_TRAINING_MATRIX = f"""{WITH_VOCABULARY},
cells AS (SELECT item_id, term, term_id, count(*) AS tf FROM item_terms JOIN vocabulary USING (term) GROUP BY ALL)
SELECT item_id, coalesce(term, '') AS term, term_id, coalesce(tf, 0) AS tf, category_l4,
    (SELECT count(*) FROM vocabulary) AS n_features
FROM (SELECT DISTINCT item_id, category_l4 FROM item_terms) LEFT JOIN cells USING (item_id)"""

PREPARE_SCORING_MATRIX = f"""{WITH_VOCABULARY},
cells AS (SELECT line_id, term, term_id, count(*) AS tf FROM kept_line_terms JOIN vocabulary USING (term) GROUP BY ALL)
SELECT line_id, coalesce(term, '') AS term, term_id, coalesce(tf, 0) AS tf, run_id, transaction_id
FROM scoring_items LEFT JOIN cells USING (line_id)"""

COUNT_VECTORS = f"""{WITH_VOCABULARY},
cells AS (SELECT line_id, term_id, count(*) AS tf FROM line_terms JOIN vocabulary USING (term) GROUP BY ALL),
vectors AS (
    SELECT line_id, list(term_id ORDER BY term_id) AS ids, list(tf ORDER BY term_id) AS tfs FROM cells GROUP BY line_id)
SELECT line_id, transaction_id, (SELECT count(*) FROM vocabulary) AS n_features,
    coalesce(ids, []) AS term_ids, coalesce(tfs, []) AS term_counts
FROM scoring_items LEFT JOIN vectors USING (line_id)"""

ROW_INDEX = """
SELECT line_id, run_id, transaction_id, row_number() OVER (ORDER BY line_id) AS row_no,
    row_number() OVER (PARTITION BY run_id ORDER BY line_id) AS run_row_no
FROM scoring_items"""

EXPORT_TOP_TERMS_MATRIX = f"""{WITH_VOCABULARY},
top_terms AS (SELECT term FROM vocabulary ORDER BY cf DESC, term LIMIT 100),
grid AS (SELECT * FROM (SELECT DISTINCT item_id, category_l4 FROM item_terms), top_terms),
counts AS (SELECT item_id, term, count(*) AS tf FROM item_terms GROUP BY ALL)
SELECT item_id, string_agg(coalesce(tf, 0)::VARCHAR, ',' ORDER BY term) AS cells, nullif(category_l4, '') AS category_l4
FROM grid LEFT JOIN counts USING (item_id, term)
GROUP BY item_id, category_l4"""
