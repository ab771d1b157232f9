-- unchecked: compared_ts, details_json
-- layout: window_start, source, key, stream_count, batch_count, count_diff, count_diff_pct, stream_avg, batch_avg, avg_diff, avg_diff_pct, stream_min, batch_min, min_diff, stream_max, batch_max, max_diff, status, root_cause_tags, compared_ts:TIMESTAMP, details_json:VARCHAR
WITH g AS (SELECT DISTINCT * EXCLUDE (last_updated_ts) FROM gold_aggregates),
b AS (SELECT DISTINCT * EXCLUDE (computed_ts) FROM batch_aggregates),
d AS (
  SELECT window_start, source, key, g.count AS stream_count, b.count AS batch_count, g.avg_value AS stream_avg, b.avg_value AS batch_avg,
         g.min_value AS stream_min, b.min_value AS batch_min, g.max_value AS stream_max, b.max_value AS batch_max
  FROM g FULL JOIN b USING (window_start, source, key)
)
-- @include _comparison
SELECT * EXCLUDE (dq_late_status, dq_dup_status) FROM comparison
