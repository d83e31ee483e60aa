-- Latest user image per id by (seq, row position).
WITH img AS (
  SELECT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
    AND rows[p].after IS NOT NULL
)
SELECT m['id'] AS id, m['login_name'], m['user_level'], m['birthday'], m['gender'], seq, ts FROM img
QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, row_pos DESC) = 1
