-- @include _validated_messages
SELECT CAST(NULL AS BLOB) AS key, value FROM reasons WHERE reason IS NOT NULL
