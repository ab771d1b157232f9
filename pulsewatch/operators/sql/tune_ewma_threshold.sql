-- @include _validated_messages
, ewma_in AS (SELECT event_id, source, key, event_ts, value FROM silver)
-- @include _ewma
, marked AS (
  SELECT e.source, CASE WHEN i >= 30 THEN abs(prior_z) END AS z, coalesce(j_injected = 'true', false) AS labelled FROM ewma e JOIN silver s USING (event_id)
), grid AS (SELECT s AS source, 2.0 + 0.5 * k AS threshold FROM unnest(['stock', 'social']) AS a(s), range(21) AS b(k)),
counts AS (
  SELECT g.source, threshold, count(*) FILTER (z >= threshold AND labelled) AS tp, count(*) FILTER (z >= threshold AND NOT labelled) AS fp,
         count(*) FILTER (labelled AND NOT coalesce(z >= threshold, false)) AS fn
  FROM grid g LEFT JOIN marked m ON g.source = m.source GROUP BY 1, 2
), ratios AS (
  SELECT source, CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM counts
), scored AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM ratios)
SELECT *, f1 IS NOT NULL AND threshold = (SELECT max(o.threshold) FROM scored o WHERE o.source = scored.source
  AND o.f1 >= (SELECT max(t.f1) FROM scored t WHERE t.source = scored.source) - 1e-9) AS best
FROM scored
