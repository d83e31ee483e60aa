-- Every image that was ever a user's latest one, ended by the earliest image behind it in the log.
WITH img AS (
  SELECT DISTINCT seq, ts, p, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') AND rows[p].after IS NOT NULL
), version AS (
  SELECT m, seq, ts AS valid_from,
         min(ts) OVER (PARTITION BY m['id'] ORDER BY seq, p ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM img WHERE m['id'] IS NOT NULL
)
SELECT m['id'], m['login_name'], m['user_level'], m['birthday'], m['gender'], seq, valid_from, valid_to
FROM version WHERE valid_to IS NULL OR valid_to > valid_from
