-- Shared suffix for DQ statements: expects a CTE ``dq_rows`` (window_start,
-- window_end, source, event_id, event_ts, ingest_ts, key, value) and ``dq_grid``
-- (window_start, window_end, source); yields the check rows.
, dq_stats AS (
  SELECT window_start, source, count(*) AS total,
         count(*) FILTER (WHERE event_id IS NULL OR event_ts IS NULL OR key IS NULL OR value IS NULL OR isnan(value)) AS nulls,
         count(*) - count(DISTINCT coalesce(event_id, chr(0) || 'null')) AS dups,
         count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 30000000) AS late,
         count(*) FILTER (WHERE NOT isnan(value) AND (
             (source = 'stock' AND (value <= 0 OR value > 5000)) OR
             (source = 'social' AND (value < 0 OR value > 100000)))) AS bad_range,
         count(DISTINCT key) AS keys
  FROM dq_rows GROUP BY 1, 2
), graded AS (
  SELECT g.window_start, g.window_end, g.source, coalesce(s.total, 0) AS total_rows, s.*,
    CASE WHEN nulls / total >= 0.05 THEN 'FAIL' WHEN nulls / total >= 0.01 THEN 'WARN' ELSE 'PASS' END AS st_null,
    CASE WHEN dups / total >= 0.02 THEN 'FAIL' WHEN dups / total >= 0.005 THEN 'WARN' ELSE 'PASS' END AS st_dup,
    CASE WHEN late / total >= 0.10 THEN 'FAIL' WHEN late / total >= 0.02 THEN 'WARN' ELSE 'PASS' END AS st_late,
    CASE WHEN bad_range / total >= 0.01 THEN 'FAIL' WHEN bad_range / total >= 0.001 THEN 'WARN' ELSE 'PASS' END AS st_range,
    CASE WHEN keys > 200 THEN 'WARN' ELSE 'PASS' END AS st_keys
  FROM dq_grid g LEFT JOIN dq_stats s ON g.window_start = s.window_start AND g.source = s.source
), checks AS (
  SELECT window_start, window_end, source, 'data_presence_last_5m' AS check_name, 'WARN' AS status,
         0 AS total_rows, 0 AS failed_rows FROM graded WHERE total IS NULL
  UNION ALL SELECT window_start, window_end, source, 'required_fields_not_null', st_null, total_rows, nulls FROM graded WHERE total IS NOT NULL
  UNION ALL SELECT window_start, window_end, source, 'duplicate_event_id_rate', st_dup, total_rows, dups FROM graded WHERE total IS NOT NULL
  UNION ALL SELECT window_start, window_end, source, 'late_events_over_30s_rate', st_late, total_rows, late FROM graded WHERE total IS NOT NULL
  UNION ALL SELECT window_start, window_end, source,
                   CASE source WHEN 'stock' THEN 'stock_price_range' ELSE 'social_mentions_range' END,
                   st_range, total_rows, bad_range FROM graded WHERE total IS NOT NULL
  UNION ALL SELECT window_start, window_end, source, 'unique_key_count_sanity', st_keys, total_rows, 0 FROM graded WHERE total IS NOT NULL
  UNION ALL SELECT window_start, window_end, source, 'dq_overall_summary',
                   CASE WHEN 'FAIL' IN (st_null, st_dup, st_late, st_range, st_keys) THEN 'FAIL'
                        WHEN 'WARN' IN (st_null, st_dup, st_late, st_range, st_keys) THEN 'WARN' ELSE 'PASS' END,
                   total_rows, 0 FROM graded WHERE total IS NOT NULL
)
SELECT window_start, window_end, source, check_name, status, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM checks
