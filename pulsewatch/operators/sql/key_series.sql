-- @include _validated_messages
, gold AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, count(*) AS count,
         avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
  FROM silver WHERE source = 'stock' AND key = 'QOVRA' GROUP BY 1
), r AS (
  SELECT * FROM gold WHERE window_start >= TIMESTAMPTZ '2024-05-07 23:00:00+00'
    AND window_start <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
SELECT window_start, count, avg_value, min_value, max_value,
       row_number() OVER (ORDER BY window_start DESC) <= 20 AS in_tail
FROM r ORDER BY window_start
