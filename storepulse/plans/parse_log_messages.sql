-- Every message typed, with a reason for values that are not objects or lack an integer dt.
WITH msg AS (
  SELECT msg_id, topic,
         CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j
  FROM log_messages
), r AS (
  SELECT msg_id, topic, j,
         CASE WHEN j IS NULL THEN 'bad_json'
              WHEN NOT regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+') OR TRY_CAST(j->>'$.dt' AS BIGINT) IS NULL THEN 'bad_dt'
         END AS reason
  FROM msg
), ok AS (
  SELECT msg_id, topic, reason, CASE WHEN reason IS NULL THEN j END AS k,
         CASE WHEN reason IS NULL THEN TRY_CAST(j->>'$.dt' AS BIGINT) END AS dt
  FROM r
)
SELECT msg_id, topic AS kind, reason,
       k->>'$.type' AS type, k->>'$.mid' AS mid, k->>'$.uid' AS uid, k->>'$.appid' AS appid,
       k->>'$.os' AS os, k->>'$.area' AS area,
       CASE WHEN topic <> 'event' THEN k->>'$.ch' END AS ch,
       CASE WHEN topic <> 'event' THEN k->>'$.vs' END AS vs,
       CASE WHEN topic <> 'startup' THEN k->>'$.evid' END AS evid,
       CASE WHEN topic <> 'startup' THEN k->>'$.pgid' END AS pgid,
       CASE WHEN topic <> 'startup' THEN k->>'$.npgid' END AS npgid,
       CASE WHEN topic <> 'startup' THEN k->>'$.itemid' END AS itemid,
       dt, strftime(epoch_ms(dt), '%Y-%m-%d') AS log_date, strftime(epoch_ms(dt), '%H') AS log_hour
FROM ok
