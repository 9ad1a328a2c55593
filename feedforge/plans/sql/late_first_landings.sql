-- Positions whose earliest landing came more than an hour after the event.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_topic, source_partition, source_offset
                                 ORDER BY landed_at, event_ts, raw_payload) AS rn
    FROM landed_messages) WHERE rn = 1)
SELECT source_topic, source_partition, source_offset, event_ts, landed_at,
       (epoch_us(landed_at) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM first
WHERE event_ts IS NOT NULL AND (epoch_us(landed_at) - epoch_us(event_ts)) / 1e6 > 3600
