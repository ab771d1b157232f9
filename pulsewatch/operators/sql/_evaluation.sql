-- Shared suffix for evaluation statements: expects CTEs ``ev_grid`` (window_start,
-- window_end, source, method), ``ev_rows`` (window_start, source, event_ts, ingest_ts),
-- ``ev_truth`` (window_start, source, event_id) and ``ev_alerts`` (window_start, source,
-- method, event_id).
, methods AS (SELECT unnest(['EWMA_Z', 'IFOR', 'ALL']) AS method)
, truth AS (SELECT DISTINCT t.window_start, t.source, m.method, t.event_id FROM ev_truth t, methods m)
, pred AS (
  SELECT DISTINCT window_start, source, method, event_id FROM ev_alerts
  WHERE event_id IS NOT NULL AND method IN ('EWMA_Z', 'IFOR')
  UNION
  SELECT DISTINCT window_start, source, 'ALL', event_id FROM ev_alerts WHERE event_id IS NOT NULL
), joined AS (
  SELECT coalesce(t.window_start, p.window_start) AS window_start, coalesce(t.source, p.source) AS source,
         coalesce(t.method, p.method) AS method, t.event_id IS NOT NULL AS in_truth, p.event_id IS NOT NULL AS in_pred
  FROM truth t FULL JOIN pred p
    ON t.window_start = p.window_start AND t.source = p.source AND t.method = p.method AND t.event_id = p.event_id
), counts AS (
  SELECT window_start, source, method,
         count(*) FILTER (WHERE in_truth) AS gt, count(*) FILTER (WHERE in_pred) AS pc,
         count(*) FILTER (WHERE in_truth AND in_pred) AS tp, count(*) FILTER (WHERE in_pred AND NOT in_truth) AS fp,
         count(*) FILTER (WHERE in_truth AND NOT in_pred) AS fn
  FROM joined GROUP BY 1, 2, 3
), volume AS (
  SELECT window_start, source, count(*) AS n,
         quantile_cont((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6, 0.5) AS p50,
         quantile_cont((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6, 0.95) AS p95
  FROM ev_rows GROUP BY 1, 2
), scored AS (
  SELECT g.window_start, g.window_end, g.source, g.method,
         CAST(coalesce(v.n, 0) AS BIGINT) AS throughput_events,
         coalesce(v.n, 0) / (epoch(g.window_end) - epoch(g.window_start)) AS eps,
         v.p50 AS latency_p50_seconds, v.p95 AS latency_p95_seconds,
         CAST(coalesce(c.gt, 0) AS BIGINT) AS gt_injected_count, CAST(coalesce(c.pc, 0) AS BIGINT) AS pred_alert_count,
         CAST(coalesce(c.tp, 0) AS BIGINT) AS tp, CAST(coalesce(c.fp, 0) AS BIGINT) AS fp,
         CAST(coalesce(c.fn, 0) AS BIGINT) AS fn
  FROM ev_grid g
  LEFT JOIN volume v ON g.window_start = v.window_start AND g.source = v.source
  LEFT JOIN counts c ON g.window_start = c.window_start AND g.source = c.source AND g.method = c.method
), ratios AS (
  SELECT *, CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall
  FROM scored
)
SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM ratios
