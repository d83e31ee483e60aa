-- Every message as an unchanged line, filed under the UTC day of its dt or else of its arrival.
WITH msg AS (
  SELECT msg_id, arrived_at, value,
         CASE WHEN json_valid(value) AND starts_with(ltrim(value), '{') THEN value::JSON END AS j
  FROM log_messages
)
SELECT coalesce(
         CASE WHEN regexp_full_match(coalesce(j->>'$.dt', ''), '[0-9]+')
              THEN strftime(epoch_ms(TRY_CAST(j->>'$.dt' AS BIGINT)), '%Y-%m-%d') END,
         strftime(arrived_at, '%Y-%m-%d')) AS log_date,
       msg_id, value AS line
FROM msg
