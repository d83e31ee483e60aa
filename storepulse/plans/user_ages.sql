-- Age in whole 365-day years as of 2025-03-10 00:00 UTC and age band of every known user.
WITH img AS (
  SELECT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
    AND rows[p].after IS NOT NULL
), users AS (
  SELECT m['id'] AS id, m['birthday'] AS birthday FROM img
  QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, row_pos DESC) = 1
), aged AS (
  SELECT id, birthday,
         CAST(floor((1741564800000 - epoch_ms(CAST(CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(birthday, '%Y-%m-%d') END AS TIMESTAMP))) / 31536000000) AS INTEGER) AS age
  FROM users
)
SELECT id, birthday, age,
       CASE WHEN age < 20 THEN 'under_20' WHEN age < 30 THEN '20_to_29' WHEN age >= 30 THEN '30_and_over' END AS band
FROM aged
