-- Payloads landed at more than one position of one topic.
SELECT source_topic, raw_payload, count(DISTINCT (source_partition, source_offset)) AS positions,
       min(source_offset) AS first_offset, max(source_offset) AS last_offset
FROM landed_messages WHERE raw_payload IS NOT NULL
GROUP BY source_topic, raw_payload
HAVING count(DISTINCT (source_partition, source_offset)) > 1
