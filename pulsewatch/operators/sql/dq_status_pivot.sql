-- Latest lateness and duplicate statuses per source side by side.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history WHERE check_name IN ('late_events_over_30s_rate', 'duplicate_event_id_rate')
)
SELECT source,
       max(CASE WHEN check_name = 'late_events_over_30s_rate' THEN status END) AS dq_late_status,
       max(CASE WHEN check_name = 'duplicate_event_id_rate' THEN status END) AS dq_dup_status,
       max(created_ts) AS dq_last_ts
FROM ranked WHERE rn = 1 GROUP BY source
