-- @include _validated_messages
SELECT topic, "partition", "offset", reason FROM reasons
