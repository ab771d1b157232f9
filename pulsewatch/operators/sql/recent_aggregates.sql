-- @include _validated_messages
, gold AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, source, key, count(*) AS count,
         avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
  FROM silver GROUP BY 1, 2, 3
), r AS (
  SELECT * FROM gold WHERE window_start >= TIMESTAMPTZ '2024-05-07 23:45:00+00'
    AND window_start <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, source, key) AS INTEGER) AS rank,
       window_start, source, key, count, avg_value, min_value, max_value
FROM r ORDER BY window_start DESC, source, key LIMIT 200
