-- Shared suffix: the EWMA recurrence (span 20) over CTE ``ewma_in`` (event_id,
-- source, key, event_ts, value), each series ordered by event_ts then event_id.
, pts AS (
  SELECT *, row_number() OVER (PARTITION BY source, key ORDER BY event_ts, event_id) AS i,
         count(*) OVER (PARTITION BY source, key) AS n
  FROM ewma_in
), rec AS (
  SELECT source, key, i, n, event_id, event_ts, value, value AS m, CAST(0.0 AS DOUBLE) AS v,
         CAST(NULL AS DOUBLE) AS pm, CAST(NULL AS DOUBLE) AS pv
  FROM pts WHERE i = 1
  UNION ALL
  SELECT p.source, p.key, p.i, p.n, p.event_id, p.event_ts, p.value,
         r.m + (2.0 / 21.0) * (p.value - r.m),
         r.v + (2.0 / 21.0) * ((p.value - (r.m + (2.0 / 21.0) * (p.value - r.m)))
                               * (p.value - (r.m + (2.0 / 21.0) * (p.value - r.m))) - r.v),
         r.m, r.v
  FROM rec r JOIN pts p ON p.source = r.source AND p.key = r.key AND p.i = r.i + 1
), ewma AS (
  SELECT *, sqrt(v) AS ewma_std, CASE WHEN v > 0 THEN (value - m) / sqrt(v) END AS z,
         CASE WHEN pv > 0 THEN (value - pm) / sqrt(pv) END AS prior_z
  FROM rec
)
