-- Accepted orders with the abusive coupon windows of their buyer in the 24 hours before.
WITH placed AS (
  SELECT order_id, user_id, total_amount, ordered_at::TIMESTAMP AS ordered_at FROM ({{order_channel_attribution}})
), win AS (
  SELECT mid, window_end, unnest(coupon_uids) AS uid FROM ({{device_coupon_windows}}) WHERE len(coupon_uids) >= 3 AND NOT viewed
)
SELECT order_id, user_id, total_amount, ordered_at, count(*) AS n_windows, max(window_end) AS last_window_end, list_sort(list(DISTINCT mid)) AS mids
FROM placed JOIN win ON uid = user_id AND window_end BETWEEN ordered_at - INTERVAL 24 HOURS AND ordered_at
GROUP BY ALL
