"""Brute-force reference implementations of some of the predefined queries, in DuckDB SQL.

Input tables are read from views of the same name. The tests compare each query with its reference.
"""

BENCHMARK_CONTAMINATION = r"""WITH
texts AS (
  SELECT true AS is_document, doc_id AS id, text FROM documents
  UNION ALL SELECT false, item_id, text FROM benchmark),
split AS MATERIALIZED (
  SELECT is_document, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
item_windows AS (
  SELECT id AS item_id, least(len(words), 13) AS size,
    unnest([words[i:i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
  FROM split WHERE NOT is_document AND len(words) > 0),
document_windows AS (
  SELECT id AS doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
    unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS passage
  FROM split, (SELECT DISTINCT size FROM item_windows) WHERE is_document),
hits AS (
  SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS word
  FROM document_windows JOIN item_windows USING (passage)),
totals AS (
  SELECT doc_id AS id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
  coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
  coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE is_document
"""

NEAREST_VECTORS = """WITH
vectors AS MATERIALIZED (
  SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
  FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
    CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
  CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
  vec_id, score
FROM scored QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""WITH
split AS MATERIALIZED (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
windows AS (
  SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS start,
    unnest([array_to_string(words[i:i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)])
      AS passage
  FROM split),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
placed AS (
  SELECT doc_id, unnest(generate_series(1, len(words))) AS place, unnest(words) AS word FROM split),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
