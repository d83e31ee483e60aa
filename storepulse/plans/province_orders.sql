-- Accepted orders by creation day and province.
SELECT create_date, coalesce(nullif(province_id, ''), 'unknown') AS province, count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       sum(total_amount)::DECIMAL(18,2) AS order_amount
FROM ({{order_table_load}}) t(id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id, img_url, total_amount,
  expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body, create_date, create_hour)
GROUP BY ALL
