-- @include _validated_messages
, hashed AS (
  SELECT *, md5(event_id) AS hx FROM silver
), u AS (
  SELECT *, CAST(('0x' || substr(hx, 1, 8)) AS UBIGINT) / 4294967296.0 AS draw,
         CAST(('0x' || substr(hx, 9, 1)) AS INTEGER) < 8 AS spike
  FROM hashed
), chosen AS (
  SELECT *, (source = 'stock' AND draw < 0.005) OR (source = 'social' AND draw < 0.01) AS pick FROM u
)
SELECT event_id, source, key, event_ts,
       CASE WHEN NOT pick THEN value
            WHEN source = 'social' THEN value * 15
            WHEN spike THEN round(value * 1.6, 2) ELSE round(value * 0.6, 2) END AS value,
       pick AS injected_anomaly,
       CASE WHEN NOT pick THEN NULL WHEN source = 'social' OR spike THEN 'spike' ELSE 'drop' END AS injected_anomaly_type
FROM chosen
