-- Every request with the first failed check, parsed dates, and page and size of valid sales requests.
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(date_param, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(page_param, '[0-9]+') AND TRY_CAST(page_param AS INTEGER) >= 1 THEN TRY_CAST(page_param AS INTEGER) END AS pg,
    CASE WHEN regexp_full_match(size_param, '[0-9]+') AND TRY_CAST(size_param AS INTEGER) >= 1 THEN TRY_CAST(size_param AS INTEGER) END AS sz
  FROM dashboard_requests
), v AS (
  SELECT *, CASE
      WHEN endpoint NOT IN ('totals', 'hourly', 'sales') OR endpoint IS NULL THEN 'bad_endpoint'
      WHEN d IS NULL THEN 'bad_date'
      WHEN endpoint = 'hourly' AND coalesce(metric_param NOT IN ('dau', 'order_amount'), true) THEN 'bad_metric'
      WHEN endpoint = 'sales' AND pg IS NULL THEN 'bad_page'
      WHEN endpoint = 'sales' AND sz IS NULL THEN 'bad_size'
    END AS reason
  FROM r
)
SELECT request_id, endpoint, reason, d AS report_date, CAST(d - INTERVAL 1 DAY AS DATE) AS prev_date,
       CASE WHEN reason IS NULL AND endpoint = 'sales' THEN pg END AS page,
       CASE WHEN reason IS NULL AND endpoint = 'sales' THEN sz END AS size
FROM v
