-- 'Novix coupon' over sale details (product name) and coupon alerts (device, items, actions), BM25 per collection.
WITH dict AS (
  SELECT DISTINCT lower(word) AS w FROM analyzer_words WHERE word <> ''
), pat AS (
  SELECT '(?:' || coalesce((SELECT string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}\-&])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w) FROM dict) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+)' AS p
), sd AS (
{{sale_details}}
), al AS (
{{coupon_abuse_alerts}}
), docs0 AS (
  SELECT 'sale_details' AS collection, doc_id, sku_name AS text FROM sd
  UNION ALL
  SELECT 'coupon_alerts', doc_id, concat_ws(' ', mid, array_to_string(item_ids, ' '), array_to_string(events, ' ')) FROM al
), docs AS (
  SELECT *, regexp_extract_all(lower(coalesce(text, '')), (SELECT p FROM pat)) AS tokens FROM docs0
), q AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower('Novix coupon'), (SELECT p FROM pat))) AS t
), stats AS (
  SELECT collection, count(*) AS n, avg(len(tokens)) AS avgdl FROM docs GROUP BY collection
), dfs AS (
  SELECT docs.collection, q.t, count(*) FILTER (WHERE list_contains(docs.tokens, q.t)) AS df FROM q, docs GROUP BY 1, 2
), per AS (
  SELECT docs.collection, docs.doc_id, q.t, len(list_filter(docs.tokens, lambda x: x = q.t)) AS tf, len(docs.tokens) AS dl
  FROM docs, q
)
SELECT per.collection, per.doc_id, CAST(count(*) FILTER (WHERE tf > 0) AS INTEGER) AS n_matched,
       sum(CASE WHEN tf > 0 THEN ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf * 2.2
                                / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avgdl)) ELSE 0 END) AS score
FROM per JOIN dfs ON dfs.collection = per.collection AND dfs.t = per.t JOIN stats ON stats.collection = per.collection
GROUP BY per.collection, per.doc_id HAVING count(*) FILTER (WHERE tf > 0) > 0
