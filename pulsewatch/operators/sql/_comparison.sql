-- Shared suffix: the stream-versus-batch comparison (CTE ``comparison``) of the
-- aligned sides in CTE ``d``, tagged with the latest DQ statuses.
, m AS (
  SELECT *,
         coalesce(stream_count, 0) - coalesce(batch_count, 0) AS count_diff,
         coalesce(stream_avg, 0) - coalesce(batch_avg, 0) AS avg_diff,
         coalesce(stream_min, 0) - coalesce(batch_min, 0) AS min_diff,
         coalesce(stream_max, 0) - coalesce(batch_max, 0) AS max_diff
  FROM d
), p AS (
  SELECT *,
         CASE WHEN batch_count IS NOT NULL AND batch_count <> 0 THEN 100.0 * count_diff / batch_count END AS count_diff_pct,
         CASE WHEN batch_avg IS NOT NULL AND batch_avg <> 0 THEN 100.0 * avg_diff / batch_avg END AS avg_diff_pct
  FROM m
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history WHERE check_name IN ('late_events_over_30s_rate', 'duplicate_event_id_rate')
), dq_pivot AS (
  SELECT source,
         max(CASE WHEN check_name = 'late_events_over_30s_rate' THEN status END) AS dq_late_status,
         max(CASE WHEN check_name = 'duplicate_event_id_rate' THEN status END) AS dq_dup_status
  FROM ranked WHERE rn = 1 GROUP BY source
)
, comparison AS (
  SELECT p.window_start, p.source, p.key, dq_late_status, dq_dup_status, stream_count, batch_count, count_diff, count_diff_pct, stream_avg, batch_avg,
       avg_diff, avg_diff_pct, stream_min, batch_min, min_diff, stream_max, batch_max, max_diff,
       CASE WHEN abs(count_diff_pct) > 5 OR abs(avg_diff_pct) > 5 THEN 'FAIL'
            WHEN abs(count_diff_pct) > 1 OR abs(avg_diff_pct) > 1 THEN 'WARN' ELSE 'MATCH' END AS status,
       list_filter([
         CASE WHEN stream_count IS NULL AND batch_count IS NOT NULL THEN 'stream_missing_or_lag' END,
         CASE WHEN stream_count IS NOT NULL AND batch_count IS NULL THEN 'batch_missing_or_not_run' END,
         CASE WHEN batch_count = 0 AND stream_count > 0 THEN 'batch_zero_possible_filtering' END,
         CASE WHEN abs(count_diff_pct) > 1 AND dq_late_status IN ('WARN', 'FAIL') THEN 'late_arrivals_high' END,
         CASE WHEN abs(count_diff_pct) > 1 AND dq_dup_status IN ('WARN', 'FAIL') THEN 'dedupe_mismatch_suspected' END,
         CASE WHEN abs(avg_diff_pct) > 1 AND (count_diff_pct IS NULL OR abs(count_diff_pct) <= 1)
              THEN 'value_distribution_shift' END,
         CASE WHEN p.window_start >= TIMESTAMPTZ '2024-05-07 23:58:00+00' THEN 'near_real_time_window' END
       ], lambda x: x IS NOT NULL) AS root_cause_tags
  FROM p LEFT JOIN dq_pivot ON p.source = dq_pivot.source
)
