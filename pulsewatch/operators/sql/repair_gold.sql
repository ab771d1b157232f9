-- unchecked: last_updated_ts
-- layout: window_start, source, key, count, avg_value, min_value, max_value, taken_from, stream_count, last_updated_ts:TIMESTAMP
WITH sides AS (
  SELECT DISTINCT window_start, source, key, count, avg_value, min_value, max_value, 'stream' AS taken_from FROM gold_aggregates WHERE count >= 1
  UNION ALL
  SELECT DISTINCT window_start, source, key, count, avg_value, min_value, max_value, 'batch' FROM batch_aggregates WHERE count >= 1
)
SELECT *, max(CASE WHEN taken_from = 'stream' THEN count END) OVER (PARTITION BY window_start, source, key) AS stream_count
FROM sides
QUALIFY row_number() OVER (PARTITION BY window_start, source, key ORDER BY count DESC, taken_from) = 1
