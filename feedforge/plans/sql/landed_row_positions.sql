-- Position text of every landed row.
SELECT source_topic, source_partition, source_offset,
       CAST(source_partition AS VARCHAR) || ':' || CAST(source_offset AS VARCHAR) AS position
FROM landed_messages
