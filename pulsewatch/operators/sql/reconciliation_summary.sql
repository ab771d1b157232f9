-- @include _validated_messages
, cmp_silver AS (
  SELECT * FROM silver
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 18:00:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
-- @include _silver_sides
-- @include _comparison
SELECT status, count(*) AS cnt FROM comparison WHERE window_start >= TIMESTAMPTZ '2024-05-07 18:00:00+00'
GROUP BY status
