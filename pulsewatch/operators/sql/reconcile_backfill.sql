-- unchecked: compared_ts, details_json
-- layout: window_start, source, key, stream_count, batch_count, count_diff, count_diff_pct, stream_avg, batch_avg, avg_diff, avg_diff_pct, stream_min, batch_min, min_diff, stream_max, batch_max, max_diff, status, root_cause_tags, compared_ts:TIMESTAMP, details_json:VARCHAR
-- @include _validated_messages
, cmp_silver AS (SELECT * FROM silver)
-- @include _silver_sides
-- @include _comparison
SELECT * EXCLUDE (dq_late_status, dq_dup_status) FROM comparison
