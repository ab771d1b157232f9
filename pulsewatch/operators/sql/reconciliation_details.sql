-- @include _validated_messages
, cmp_silver AS (
  SELECT * FROM silver
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 18:00:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
-- @include _silver_sides
-- @include _comparison
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, source, key) AS INTEGER) AS rank,
       window_start, source, key, stream_count, batch_count, count_diff_pct, avg_diff_pct, status, root_cause_tags
FROM comparison WHERE window_start >= TIMESTAMPTZ '2024-05-07 18:00:00+00'
ORDER BY window_start DESC, source, key LIMIT 500
