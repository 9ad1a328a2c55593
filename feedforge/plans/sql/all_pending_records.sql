-- Every pending broker record.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM feed_records
