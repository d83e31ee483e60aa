-- Sale lines, distinct buyers and value over all groupings of day, gender, age band and level.
WITH sale AS (
  {{sale_details}}
), line AS (
  SELECT m['order_id'] || '-' || m['id'] AS doc_id, m['sku_num'] AS sku_num
  FROM (SELECT seq, p, map_from_entries(rows[p].after) AS m FROM db_changes, unnest(generate_series(1, len(rows))) t(p)
        WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_detail' AND op = 'INSERT' AND rows[p].after IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY m['order_id'], m['id'] ORDER BY seq DESC, p DESC) = 1
), valued AS (
  SELECT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN dt ELSE 'unknown' END AS day,
         coalesce(upper(user_gender), 'unknown') AS gender,
         CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_to_29' WHEN user_age >= 30 THEN '30_and_over' ELSE 'unknown' END AS age_band,
         coalesce(user_level, 'unknown') AS level, user_id,
         coalesce(sku_price * CASE WHEN regexp_full_match(sku_num, '[0-9]+') THEN CAST(sku_num AS DOUBLE) END, 0) AS amount
  FROM sale LEFT JOIN line USING (doc_id)
)
SELECT CASE WHEN grouping(day) = 1 THEN 'all' ELSE day END, CASE WHEN grouping(gender) = 1 THEN 'all' ELSE gender END,
       CASE WHEN grouping(age_band) = 1 THEN 'all' ELSE age_band END, CASE WHEN grouping(level) = 1 THEN 'all' ELSE level END,
       count(*), count(DISTINCT user_id), sum(amount)
FROM valued GROUP BY CUBE (day, gender, age_band, level) HAVING count(*) > 0
