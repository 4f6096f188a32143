"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
  SELECT DISTINCT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
  FROM (SELECT id, words, least(len(words), 13) AS size, unnest(range(1, greatest(len(words) - 11, 2))) AS start
        FROM texts WHERE is_item AND len(words) > 0)),
words AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE NOT is_item),
stretches AS (
  SELECT id, start, list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
  FROM words),
hits AS (
  SELECT id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS place
  FROM (SELECT id, start, size, array_to_string(ahead[1:size], ' ') AS phrase
        FROM stretches, (SELECT DISTINCT size FROM windows)) JOIN windows USING (size, phrase)),
found AS (
  SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""

BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
cut AS (
  SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INT AS shard FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""
