-- Device windows with 3+ distinct coupon accounts and no item view.
WITH msg AS (
  SELECT DISTINCT value FROM log_messages WHERE topic = 'event'
), parsed AS (
  SELECT CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j FROM msg
), ev AS (
  SELECT j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.evid' AS evid, j->>'$.itemid' AS itemid,
         TRY_CAST(j->>'$.dt' AS BIGINT) AS dt
  FROM parsed
  WHERE j IS NOT NULL AND regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+') AND coalesce(j->>'$.mid', '') <> ''
), win AS (
  SELECT ev.*, (dt // 5000) * 5000 - k * 5000 AS ws FROM ev, range(6) t(k)
), summary AS (
  SELECT mid, ws, count(*) AS n_events,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS items,
         count(*) FILTER (WHERE evid = 'coupon') AS coupons,
         count(*) FILTER (WHERE evid = 'clickItem') > 0 AS viewed
  FROM win GROUP BY mid, ws
)
SELECT mid, ws + 30000 AS window_end, len(uids) AS n_accounts, coupons AS n_coupons
FROM summary WHERE coalesce(len(uids), 0) >= 3 AND NOT viewed
