-- Maximal runs of offsets seen neither in landing nor in the pending feed.
WITH pos AS (
  SELECT DISTINCT source_topic, source_partition, source_offset FROM (
    SELECT source_topic, source_partition, source_offset FROM landed_messages
    UNION ALL
    SELECT topic, "partition", "offset" FROM feed_records)),
nxt AS (
  SELECT *, lag(source_offset) OVER (PARTITION BY source_topic, source_partition
                                     ORDER BY source_offset) AS prev
  FROM pos)
SELECT source_topic, source_partition, prev + 1 AS gap_start, source_offset - 1 AS gap_end,
       source_offset - prev - 1 AS missing
FROM nxt WHERE source_offset - prev > 1
