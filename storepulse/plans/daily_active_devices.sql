-- First launch of each device on each UTC day, smallest dt then msg_id.
WITH msg AS (
  SELECT msg_id, topic, arrived_at,
         CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j
  FROM log_messages
), launch AS (
  SELECT msg_id, j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
         j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.vs' AS vs, TRY_CAST(j->>'$.dt' AS BIGINT) AS dt
  FROM msg
  WHERE topic = 'startup' AND j IS NOT NULL
    AND regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+')
    AND coalesce(j->>'$.mid', '') <> ''
), ranked AS (
  SELECT *, strftime(epoch_ms(dt), '%Y-%m-%d') AS log_date, strftime(epoch_ms(dt), '%H') AS log_hour,
         row_number() OVER (PARTITION BY strftime(epoch_ms(dt), '%Y-%m-%d'), mid ORDER BY dt, msg_id) AS rn
  FROM launch
)
SELECT log_date, mid, uid, appid, area, os, ch, vs, log_hour, dt, msg_id FROM ranked WHERE rn = 1
