-- For every accepted sales request: its page of all-token hits ranked by BM25 (6 decimals), then doc_id.
WITH dict AS (
  SELECT DISTINCT lower(word) AS w FROM analyzer_words WHERE word <> ''
), pat AS (
  SELECT '(?:' || coalesce((SELECT string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}\-&])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w) FROM dict) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+)' AS p
), sd AS (
{{sale_details}}
), req AS (
  SELECT request_id, keyword, CAST(TRY_CAST(TRY_STRPTIME(date_param, '%Y-%m-%d') AS DATE) AS VARCHAR) AS d,
         TRY_CAST(page_param AS INTEGER) AS page, TRY_CAST(size_param AS INTEGER) AS size
  FROM dashboard_requests
  WHERE endpoint = 'sales' AND regexp_full_match(date_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(date_param, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(page_param, '[0-9]+') AND TRY_CAST(page_param AS INTEGER) >= 1
    AND regexp_full_match(size_param, '[0-9]+') AND TRY_CAST(size_param AS INTEGER) >= 1
), rq AS (
  SELECT *, list_distinct(regexp_extract_all(lower(coalesce(keyword, '')), (SELECT p FROM pat))) AS qt FROM req
), docs AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), (SELECT p FROM pat)) AS tokens
  FROM sd WHERE dt IN (SELECT d FROM rq)
), stats AS (
  SELECT dt, count(*) AS n, avg(len(tokens)) AS avgdl FROM docs GROUP BY dt
), rt AS (
  SELECT request_id, d, len(qt) AS nt, unnest(qt) AS t FROM rq
), dfs AS (
  SELECT q.d, q.t, count(*) FILTER (WHERE list_contains(docs.tokens, q.t)) AS df
  FROM (SELECT DISTINCT d, t FROM rt) q JOIN docs ON docs.dt = q.d GROUP BY 1, 2
), per AS (
  SELECT rt.request_id, rt.nt, docs.doc_id, docs.dt, rt.t, len(list_filter(docs.tokens, lambda x: x = rt.t)) AS tf,
         len(docs.tokens) AS dl
  FROM rt JOIN docs ON docs.dt = rt.d
), hits AS (
  SELECT per.request_id, per.doc_id, max(per.nt) AS nt, count(*) FILTER (WHERE tf > 0) AS nm,
         sum(CASE WHEN tf > 0 THEN ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf * 2.2
                                  / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avgdl)) ELSE 0 END) AS score
  FROM per JOIN dfs ON dfs.d = per.dt AND dfs.t = per.t JOIN stats ON stats.dt = per.dt
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE tf > 0) > 0
), all_hits AS (
  SELECT * FROM hits WHERE nm = nt
), ranked AS (
  SELECT all_hits.request_id, all_hits.doc_id, all_hits.score,
         CAST(row_number() OVER (PARTITION BY all_hits.request_id ORDER BY round(all_hits.score, 6) DESC, all_hits.doc_id) AS INTEGER) AS rank
  FROM all_hits
)
SELECT ranked.request_id, ranked.rank, ranked.doc_id, ranked.score
FROM ranked JOIN req ON req.request_id = ranked.request_id
WHERE ranked.rank BETWEEN (req.page - 1) * req.size + 1 AND req.page * req.size
