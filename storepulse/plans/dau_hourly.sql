-- Devices by UTC hour of their first launch on 2025-03-05.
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
  SELECT mid, min(dt) AS dt FROM launch
  WHERE strftime(epoch_ms(dt), '%Y-%m-%d') = '2025-03-05' GROUP BY mid
)
SELECT strftime(epoch_ms(dt), '%H') AS log_hour, count(*) AS n FROM first GROUP BY 1
