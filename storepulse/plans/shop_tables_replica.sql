-- Rows of the shop's tables as the change log leaves them: the last event of each id, unless it removed the row.
WITH entry AS (
  SELECT DISTINCT ON (seq) * FROM db_changes
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')
), changed AS (
  SELECT seq, ts, table_name, op, p AS row_pos, rows[p].after AS after,
         CASE WHEN rows[p].before IS NOT NULL THEN map_from_entries(rows[p].before)['id'] END AS old_id,
         CASE WHEN rows[p].after IS NOT NULL THEN map_from_entries(rows[p].after)['id'] END AS new_id
  FROM entry, unnest(generate_series(1, len(rows))) t(p)
), event AS (
  SELECT table_name, old_id AS id, seq, row_pos, ts, NULL AS after FROM changed WHERE op = 'DELETE' AND old_id IS NOT NULL
  UNION ALL
  SELECT table_name, old_id, seq, row_pos, ts, NULL FROM changed WHERE op = 'UPDATE' AND old_id IS NOT NULL AND new_id IS NOT NULL AND old_id <> new_id
  UNION ALL
  SELECT table_name, new_id, seq, row_pos, ts, after FROM changed WHERE op <> 'DELETE' AND new_id IS NOT NULL
), latest AS (
  SELECT * FROM event QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, row_pos DESC) = 1
)
SELECT table_name, id,
       map_from_entries(list_transform(after, lambda x: {'name': x.name, 'value':
         CASE WHEN table_name = 'order_info' AND x.name = 'consignee_tel' THEN substr(x.value, 1, 3) || '****' || substr(x.value, 8) ELSE x.value END})) AS image,
       seq, ts
FROM latest WHERE after IS NOT NULL
