-- @include _validated_messages
, slots AS (SELECT *, CAST(epoch_us(event_ts) // 600000000 AS BIGINT) AS slot FROM silver),
attention AS (SELECT slot, sum(value) AS a FROM slots WHERE source = 'social' GROUP BY 1),
prices AS (SELECT key, slot, avg(value) AS p FROM slots WHERE source = 'stock' GROUP BY 1, 2),
moves AS (SELECT x.key, x.slot, abs(x.p / y.p - 1) AS m FROM prices x JOIN prices y ON y.key = x.key AND y.slot = x.slot - 1),
grid AS (SELECT DISTINCT key, l AS lag FROM prices, range(7) AS r(l)),
pairs AS (
  SELECT g.key, g.lag, j.m, j.a FROM grid g
  LEFT JOIN (SELECT moves.key, moves.slot - attention.slot AS lag, m, a FROM moves, attention WHERE moves.slot - attention.slot BETWEEN 0 AND 6) j
    ON j.key = g.key AND j.lag = g.lag
)
SELECT key, CAST(lag * 10 AS INTEGER) AS lag_minutes, count(m) AS pairs,
       CASE WHEN count(m) >= 3 AND max(a) - min(a) >= 1e-9 AND max(m) - min(m) >= 1e-9 THEN corr(a, m) END AS correlation
FROM pairs GROUP BY ALL
