-- @include _validated_messages
, truth AS (SELECT DISTINCT source, event_id FROM silver WHERE j_injected = 'true')
, pred AS (
  SELECT DISTINCT source, method, event_id FROM alert_history
  WHERE event_id IS NOT NULL AND method IN ('EWMA_Z', 'IFOR')
  UNION
  SELECT DISTINCT source, 'ALL', event_id FROM alert_history WHERE event_id IS NOT NULL
), grid AS (
  SELECT s AS source, m AS method FROM unnest(['stock', 'social']) AS a(s), unnest(['EWMA_Z', 'IFOR', 'ALL']) AS b(m)
), counts AS (
  SELECT g.source, g.method,
         (SELECT count(*) FROM truth t WHERE t.source = g.source) AS gt,
         (SELECT count(*) FROM pred p WHERE p.source = g.source AND p.method = g.method) AS pc,
         (SELECT count(*) FROM pred p JOIN truth t ON p.event_id = t.event_id AND p.source = t.source
           WHERE p.source = g.source AND p.method = g.method) AS tp
  FROM grid g
), ratios AS (
  SELECT source, method, CAST(gt AS BIGINT) AS gt_injected_count, CAST(pc AS BIGINT) AS pred_alert_count,
         CAST(tp AS BIGINT) AS tp, CAST(pc - tp AS BIGINT) AS fp, CAST(gt - tp AS BIGINT) AS fn,
         CASE WHEN pc <> 0 THEN tp / pc END AS precision, CASE WHEN gt <> 0 THEN tp / gt END AS recall
  FROM counts
)
SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM ratios
