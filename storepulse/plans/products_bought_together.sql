-- Pairs of products on the lines of one order, against the orders that hold each.
WITH line AS (
  SELECT map_from_entries(rows[p].after) AS m FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail' AND op = 'INSERT' AND rows[p].after IS NOT NULL
), held AS (
  SELECT DISTINCT m['order_id'] AS order_id, m['sku_id'] AS sku_id FROM line WHERE m['order_id'] <> '' AND m['sku_id'] <> ''
), product AS (
  SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id
), pair AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, pair.n AS n_orders, pair.n / a.n AS share_a, pair.n / b.n AS share_b,
       (pair.n / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pair JOIN product a ON a.sku_id = sku_a JOIN product b ON b.sku_id = sku_b
