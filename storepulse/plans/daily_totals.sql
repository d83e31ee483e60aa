-- Active devices, new devices and order amount for 2025-03-05.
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
), launch_msg AS (
  SELECT topic, CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j
  FROM log_messages
), launch AS (
  SELECT j->>'$.mid' AS mid, TRY_CAST(j->>'$.dt' AS BIGINT) AS dt,
         strftime(epoch_ms(TRY_CAST(j->>'$.dt' AS BIGINT)), '%Y-%m-%d') AS d
  FROM launch_msg
  WHERE topic = 'startup' AND j IS NOT NULL
    AND regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+')
    AND coalesce(j->>'$.mid', '') <> ''
), first AS (SELECT mid, min(d) AS d FROM launch GROUP BY mid)
SELECT 'dau' AS id, 'Daily active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM launch WHERE d = '2025-03-05') AS DOUBLE) AS value
UNION ALL
SELECT 'new_mid', 'New devices', CAST((SELECT count(*) FROM first WHERE d = '2025-03-05') AS DOUBLE)
UNION ALL
SELECT 'order_amount', 'Order amount', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = '2025-03-05') AS DOUBLE)
