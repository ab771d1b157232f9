-- @include _validated_messages
, cmp_silver AS (
  SELECT * FROM silver
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 18:00:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
-- @include _silver_sides
-- @include _comparison
, top_rows AS (
  SELECT root_cause_tags FROM comparison WHERE window_start >= TIMESTAMPTZ '2024-05-07 18:00:00+00'
  ORDER BY window_start DESC, source, key LIMIT 500
)
SELECT DISTINCT unnest(root_cause_tags) AS tag FROM top_rows ORDER BY tag
