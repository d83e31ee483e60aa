-- Order lines joined to orders within 300 s, with the buyer's latest image captured by the pair's later time.
WITH img AS (
  SELECT DISTINCT seq, ts, table_name, op, p - 1 AS row_pos, map_from_entries(rows[p].after) AS m
  FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND rows[p].after IS NOT NULL
    AND ((table_name IN ('order_info', 'order_detail') AND op = 'INSERT') OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')))
), o AS (
  SELECT seq AS o_seq, row_pos AS o_pos, ts AS o_ts, m['id'] AS id, m['order_status'] AS order_status,
         m['create_time'] AS create_time, m['user_id'] AS user_id
  FROM img WHERE table_name = 'order_info'
), l AS (
  SELECT seq AS l_seq, row_pos AS l_pos, ts AS l_ts, m['id'] AS order_detail_id, m['order_id'] AS order_id,
         m['sku_id'] AS sku_id, m['sku_name'] AS sku_name, m['order_price'] AS order_price
  FROM img WHERE table_name = 'order_detail'
), u AS (
  SELECT seq AS u_seq, row_pos AS u_pos, ts AS u_ts, m['id'] AS u_id, m['gender'] AS gender,
         m['user_level'] AS user_level, m['birthday'] AS birthday
  FROM img WHERE table_name = 'user_info'
), pairs AS (
  SELECT o.*, l.*, greatest(o.o_ts, l.l_ts) AS pair_ts
  FROM o JOIN l ON l.order_id = o.id AND abs(epoch_ms(l.l_ts) - epoch_ms(o.o_ts)) <= 300000
), enriched AS (
  SELECT p.*, u.u_id, u.gender, u.user_level, u.birthday
  FROM pairs p LEFT JOIN u ON u.u_id = p.user_id AND u.u_ts <= p.pair_ts
  QUALIFY row_number() OVER (PARTITION BY p.o_seq, p.o_pos, p.l_seq, p.l_pos ORDER BY u.u_seq DESC NULLS LAST, u.u_pos DESC NULLS LAST) = 1
), sales AS (
  SELECT id || '-' || order_detail_id AS doc_id, order_detail_id, id AS order_id, order_status, create_time, user_id,
         sku_id, sku_name,
         CASE WHEN regexp_full_match(trim(order_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(order_price) AS DOUBLE) END AS sku_price,
         split_part(create_time, ' ', 1) AS dt,
         gender AS user_gender, user_level,
         CASE WHEN u_id IS NULL THEN 0 ELSE CAST(floor((1741564800000 - epoch_ms(CAST(CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_STRPTIME(birthday, '%Y-%m-%d') END AS TIMESTAMP))) / 31536000000) AS INTEGER) END AS user_age,
         u_id IS NOT NULL AS user_known, l_seq, l_pos, o_seq, o_pos
  FROM enriched
)
SELECT doc_id, order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name, sku_price, dt,
       user_gender, user_level, user_age, user_known
FROM sales
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY l_seq DESC, l_pos DESC, o_seq DESC, o_pos DESC) = 1
