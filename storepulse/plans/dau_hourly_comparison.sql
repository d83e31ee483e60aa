-- Devices by hour of first launch on 2025-03-05 and on 2025-03-04, all 24 hours.
WITH msg AS (
  SELECT topic, CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j
  FROM log_messages
), launch AS (
  SELECT j->>'$.mid' AS mid, TRY_CAST(j->>'$.dt' AS BIGINT) AS dt
  FROM msg
  WHERE topic = 'startup' AND j IS NOT NULL
    AND regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+')
    AND coalesce(j->>'$.mid', '') <> ''
), first AS (
  SELECT strftime(epoch_ms(dt), '%Y-%m-%d') AS d, mid, min(dt) AS dt FROM launch GROUP BY 1, 2
), hours AS (
  SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)
)
SELECT hours.hour,
       count(*) FILTER (WHERE first.d = '2025-03-05') AS today,
       count(*) FILTER (WHERE first.d = '2025-03-04') AS yesterday
FROM hours LEFT JOIN first ON strftime(epoch_ms(first.dt), '%H') = hours.hour
GROUP BY hours.hour
