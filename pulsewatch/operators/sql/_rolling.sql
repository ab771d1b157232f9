-- Shared suffix: rolling features of every silver row (CTE ``feats``).
, rw AS (
  SELECT event_id, source, key, event_ts, value,
         coalesce(value - lag(value) OVER s, 0) AS delta,
         row_number() OVER s AS i, count(*) OVER (PARTITION BY source, key) AS n,
         count(value) OVER f AS cnt, avg(value) OVER f AS m, stddev_samp(value) OVER f AS sd
  FROM silver
  WINDOW s AS (PARTITION BY source, key ORDER BY event_ts, event_id),
         f AS (PARTITION BY source, key ORDER BY event_ts, event_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), feats AS (
  SELECT event_id, source, key, event_ts, value, delta, i, n,
         CASE WHEN cnt >= 5 THEN coalesce(sd, 0) ELSE 0 END AS roll_std_10,
         CASE WHEN cnt >= 5 AND sd > 0 THEN (value - m) / sd ELSE 0 END AS z_approx
  FROM rw
)
