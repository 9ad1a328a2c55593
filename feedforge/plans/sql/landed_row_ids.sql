-- Stable id of every landed row: MD5 of position_topic_payload_landedAt (UTC, six fraction digits).
SELECT source_topic, source_partition, source_offset, landed_at,
       md5(CAST(source_partition AS VARCHAR) || ':' || CAST(source_offset AS VARCHAR) || '_'
           || source_topic || '_' || coalesce(raw_payload, 'None') || '_'
           || strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d %H:%M:%S.%f')) AS raw_ref_id
FROM landed_messages
