-- Devices and accounts that abusive coupon windows connect, by following links from each of them.
WITH RECURSIVE win AS (
  {{device_coupon_windows}}
), link AS (
  SELECT DISTINCT '0' || mid AS a, '1' || uid AS b FROM win, unnest(coupon_uids) t(uid) WHERE len(coupon_uids) >= 3 AND NOT viewed
), both_ways AS (
  SELECT a, b FROM link UNION ALL SELECT b, a FROM link
), reached(start, node) AS (
  SELECT DISTINCT a, a FROM both_ways
  UNION
  SELECT r.start, l.b FROM reached r JOIN both_ways l ON l.a = r.node
)
SELECT CASE WHEN start[1] = '0' THEN 'device' ELSE 'account' END AS kind, substr(start, 2) AS member, substr(min(node), 2) AS ring,
       count(*) FILTER (WHERE node[1] = '0') AS n_devices, count(*) FILTER (WHERE node[1] = '1') AS n_accounts
FROM reached GROUP BY start
