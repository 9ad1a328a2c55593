-- Every landed row with the six landing columns.
SELECT source_topic, raw_payload, landed_at, source_partition, source_offset, event_ts
FROM landed_messages
