-- Each order line image once, with numeric price and quantity and a reject reason.
WITH img AS (
  SELECT DISTINCT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail' AND op = 'INSERT'
    AND rows[p].after IS NOT NULL
), typed AS (
  SELECT seq, row_pos, m['id'] AS id, m['order_id'] AS order_id, m['sku_id'] AS sku_id, m['sku_name'] AS sku_name,
         CASE WHEN regexp_full_match(trim(m['order_price']), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(m['order_price']) AS DOUBLE) END AS sku_price,
         CASE WHEN regexp_full_match(m['sku_num'], '[0-9]+') THEN TRY_CAST(m['sku_num'] AS INTEGER) END AS sku_num,
         ts AS src_ts
  FROM img
)
SELECT *, CASE WHEN coalesce(order_id, '') = '' THEN 'no_order_id' WHEN sku_price IS NULL THEN 'bad_price' END AS reason
FROM typed
