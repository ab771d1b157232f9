-- @include _validated_messages
-- @include _rolling
SELECT event_id, list_filter([
         CASE WHEN abs(delta) > 3 * roll_std_10 THEN 'Sudden value change detected' END,
         CASE WHEN abs(z_approx) > 3 THEN 'Value deviates strongly from rolling mean' END,
         CASE WHEN roll_std_10 > 0.05 * abs(value) THEN 'Volatility spike detected' END], lambda x: x IS NOT NULL) AS reasons
FROM feats
