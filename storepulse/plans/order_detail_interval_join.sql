-- Orders paired with their lines captured at most 300 s apart, either first.
WITH oimg AS (
  SELECT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND op = 'INSERT'
    AND rows[p].after IS NOT NULL
), limg AS (
  SELECT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail' AND op = 'INSERT'
    AND rows[p].after IS NOT NULL
), o AS (
  SELECT m['id'] AS id, ts AS order_ts FROM oimg
  QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, row_pos DESC) = 1
), l AS (
  SELECT m['id'] AS order_detail_id, m['order_id'] AS order_id, ts AS line_ts FROM limg
  QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, row_pos DESC) = 1
)
SELECT o.id AS order_id, l.order_detail_id, o.order_ts, l.line_ts, epoch_ms(l.line_ts) - epoch_ms(o.order_ts) AS gap_ms
FROM o JOIN l ON l.order_id = o.id AND abs(epoch_ms(l.line_ts) - epoch_ms(o.order_ts)) <= 300000
