-- Each day's top 10 products by sold lines (ties by sku_id), with line value.
WITH sd AS (
{{sale_details}}
), per AS (
  SELECT dt, sku_id, count(*) AS lines, round(sum(sku_price), 2) AS line_value FROM sd WHERE sku_id IS NOT NULL AND regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY lines DESC, sku_id) AS INTEGER) AS pos FROM per
)
SELECT dt, pos, sku_id, lines, line_value FROM ranked WHERE pos <= 10
