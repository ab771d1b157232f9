-- Shared suffix: both sides of each minute window (CTE ``d``), from the silver
-- rows in CTE ``cmp_silver``.
, sides AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, source, key,
         count(*) AS batch_count, avg(value) AS batch_avg, min(value) AS batch_min, max(value) AS batch_max,
         count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 7200000000) AS sc,
         avg(value) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 7200000000) AS sa,
         min(value) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 7200000000) AS smin,
         max(value) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 7200000000) AS smax
  FROM cmp_silver
  GROUP BY 1, 2, 3
), d AS (
  SELECT window_start, source, key,
         CASE WHEN sc > 0 THEN sc END AS stream_count, batch_count,
         CASE WHEN sc > 0 THEN sa END AS stream_avg, batch_avg,
         CASE WHEN sc > 0 THEN smin END AS stream_min, batch_min,
         CASE WHEN sc > 0 THEN smax END AS stream_max, batch_max
  FROM sides
)
