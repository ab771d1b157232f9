-- @include _validated_messages
, pos AS (
  SELECT event_id, source, key, event_ts,
         row_number() OVER (PARTITION BY source, key ORDER BY event_ts, event_id) AS point_index,
         count(*) OVER (PARTITION BY source, key) AS series_points
  FROM silver
)
SELECT event_id, source, key, event_ts, point_index, series_points, point_index > series_points - 20 AS is_tail
FROM pos WHERE series_points >= 30
