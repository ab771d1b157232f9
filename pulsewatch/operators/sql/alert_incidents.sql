WITH marked AS (
  SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER w + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM alert_history WINDOW w AS (PARTITION BY source, key ORDER BY event_ts)
), numbered AS (SELECT *, sum(opens) OVER (PARTITION BY source, key ORDER BY event_ts) AS incident FROM marked)
SELECT source, key, min(event_ts) AS started_ts, max(event_ts) AS ended_ts, count(*) AS alerts, count(DISTINCT event_id) AS events,
       coalesce(list_sort(list(DISTINCT method) FILTER (method IS NOT NULL)), []) AS methods,
       count(*) FILTER (anomaly_type = 'spike') AS spikes, count(*) FILTER (anomaly_type = 'drop') AS drops, min(created_ts) AS first_created_ts,
       count(*) FILTER (method = 'EWMA_Z') > 0 AND count(*) FILTER (method = 'IFOR') > 0 AS confirmed
FROM numbered GROUP BY source, key, incident
