-- Search tokens of every distinct captured product name, dictionary words kept whole.
WITH dict AS (
  SELECT DISTINCT lower(word) AS w FROM analyzer_words WHERE word <> ''
), pat AS (
  SELECT '(?:' || coalesce((SELECT string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}\-&])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w) FROM dict) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+)' AS p
), names AS (
  SELECT DISTINCT map_from_entries(rows[p].after)['sku_name'] AS sku_name
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail' AND op = 'INSERT'
    AND rows[p].after IS NOT NULL
)
SELECT sku_name, regexp_extract_all(lower(sku_name), (SELECT p FROM pat)) AS tokens
FROM names WHERE sku_name IS NOT NULL
