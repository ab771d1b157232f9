-- @include _validated_messages
, days AS (SELECT source, key, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, value FROM silver),
pairs AS (SELECT DISTINCT a.source, a.key, a.day FROM days a JOIN days b ON a.source = b.source AND a.key = b.key AND b.day = a.day - 1),
points AS (SELECT DISTINCT p.source, p.key, p.day, d.value FROM pairs p JOIN days d ON d.source = p.source AND d.key = p.key AND d.day IN (p.day, p.day - 1)),
own AS (SELECT source, key, day, value, count(*) AS c FROM days GROUP BY ALL),
shares AS (
  SELECT x.source, x.key, x.day, x.value,
         sum(coalesce(a.c, 0)) OVER w / sum(coalesce(a.c, 0)) OVER (PARTITION BY x.source, x.key, x.day) AS now_share,
         sum(coalesce(b.c, 0)) OVER w / sum(coalesce(b.c, 0)) OVER (PARTITION BY x.source, x.key, x.day) AS prior_share
  FROM points x
  LEFT JOIN own a ON a.source = x.source AND a.key = x.key AND a.day = x.day AND a.value = x.value
  LEFT JOIN own b ON b.source = x.source AND b.key = x.key AND b.day = x.day - 1 AND b.value = x.value
  WINDOW w AS (PARTITION BY x.source, x.key, x.day ORDER BY x.value)
), means AS (SELECT source, key, day, count(*) AS n, avg(value) AS m FROM days GROUP BY ALL)
SELECT s.source, s.key, CAST(s.day AS TIMESTAMP) AS day, a.n AS events, b.n AS prior_events, a.m AS mean_value, b.m AS prior_mean_value, max(abs(now_share - prior_share)) AS distance
FROM shares s JOIN means a ON a.source = s.source AND a.key = s.key AND a.day = s.day JOIN means b ON b.source = s.source AND b.key = s.key AND b.day = s.day - 1
GROUP BY ALL
