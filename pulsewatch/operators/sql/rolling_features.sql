-- @include _validated_messages
, w AS (
  SELECT event_id, source, key, event_ts, value,
         coalesce(value - lag(value) OVER s, 0) AS delta,
         count(value) OVER f AS n,
         avg(value) OVER f AS m, stddev_samp(value) OVER f AS sd, min(value) OVER f AS lo, max(value) OVER f AS hi
  FROM silver
  WINDOW s AS (PARTITION BY source, key ORDER BY event_ts, event_id),
         f AS (PARTITION BY source, key ORDER BY event_ts, event_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT event_id, source, key, event_ts, value, delta, abs(delta) AS abs_delta,
       CASE WHEN n >= 5 THEN m ELSE 0 END AS roll_mean_10,
       CASE WHEN n >= 5 THEN coalesce(sd, 0) ELSE 0 END AS roll_std_10,
       CASE WHEN n >= 5 THEN lo ELSE 0 END AS roll_min_10,
       CASE WHEN n >= 5 THEN hi ELSE 0 END AS roll_max_10,
       CASE WHEN n >= 5 AND sd > 0 THEN (value - m) / sd ELSE 0 END AS z_approx
FROM w
