-- Amount of accepted orders created on 2025-03-05 by creation hour.
WITH img AS (
  SELECT seq, ts, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND op = 'INSERT'
    AND rows[p].after IS NOT NULL
), latest AS (
  SELECT seq, ts, row_pos, m FROM img
  QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, row_pos DESC) = 1
), checked AS (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_matches(m['create_time'], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:'), false) THEN 'bad_time'
      WHEN NOT coalesce(regexp_full_match(trim(m['total_amount']), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_amount'
    END AS reason
  FROM latest
), orders AS (
  SELECT m['id'] AS id, m['user_id'] AS user_id, m['order_status'] AS order_status,
         round(CAST(trim(m['total_amount']) AS DECIMAL(38,18)), 2)::DECIMAL(18,2) AS total_amount,
         m['create_time'] AS create_time, split_part(m['create_time'], ' ', 1) AS create_date,
         substr(m['create_time'], 12, 2) AS create_hour, m
  FROM checked WHERE reason IS NULL
)
SELECT create_hour, sum(total_amount)::DECIMAL(18,2) AS order_amount
FROM orders WHERE create_date = '2025-03-05' GROUP BY create_hour
