-- @include _validated_messages
-- @include _rolling
, tail AS (SELECT event_id, source, key, event_ts, abs(z_approx) AS score FROM feats WHERE n >= 80 AND i > n - 20)
, cut AS (SELECT source, key, quantile_cont(score, 0.98) AS cutoff FROM tail GROUP BY 1, 2)
SELECT t.event_id, t.source, t.key, t.event_ts, t.score, c.cutoff
FROM tail t JOIN cut c ON t.source = c.source AND t.key = c.key WHERE t.score >= c.cutoff
