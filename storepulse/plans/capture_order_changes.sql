-- Kept order, line and user row changes, each entry once, as JSON objects per topic.
WITH e AS (
  SELECT DISTINCT seq, ts, table_name, op, rows FROM db_changes
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb'
    AND ((table_name IN ('order_info', 'order_detail') AND op = 'INSERT')
         OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')))
)
SELECT seq, CAST(p - 1 AS INTEGER) AS row_pos,
       CASE table_name WHEN 'order_info' THEN 'order' WHEN 'order_detail' THEN 'detail' ELSE 'user' END AS topic,
       ts AS src_ts, CAST(to_json(map_from_entries(rows[p].after)) AS VARCHAR) AS value
FROM e, unnest(generate_series(1, len(rows))) t(p)
