-- Sale rows of 2025-03-05 whose product name holds every token of 'Novix 手机'.
WITH dict AS (
  SELECT DISTINCT lower(word) AS w FROM analyzer_words WHERE word <> ''
), pat AS (
  SELECT '(?:' || coalesce((SELECT string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}\-&])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w) FROM dict) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+)' AS p
), sd AS (
{{sale_details}}
), docs AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), (SELECT p FROM pat)) AS tokens FROM sd WHERE dt = '2025-03-05'
), q AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower('Novix 手机'), (SELECT p FROM pat))) AS t
), stats AS (
  SELECT count(*) AS n, avg(len(tokens)) AS avgdl FROM docs
), dfs AS (
  SELECT q.t, count(*) FILTER (WHERE list_contains(docs.tokens, q.t)) AS df FROM q, docs GROUP BY q.t
), per AS (
  SELECT docs.doc_id, q.t, len(list_filter(docs.tokens, lambda x: x = q.t)) AS tf, len(docs.tokens) AS dl
  FROM docs, q
), hits AS (
  SELECT per.doc_id, count(*) FILTER (WHERE tf > 0) AS n_matched,
         sum(CASE WHEN tf > 0 THEN ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf * 2.2
                                  / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avgdl)) ELSE 0 END) AS score
  FROM per JOIN dfs ON dfs.t = per.t, stats
  GROUP BY per.doc_id HAVING count(*) FILTER (WHERE tf > 0) > 0
), all_hits AS (
  SELECT hits.* FROM hits WHERE n_matched = (SELECT count(*) FROM q)
)
SELECT doc_id FROM all_hits
