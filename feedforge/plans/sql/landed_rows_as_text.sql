-- Landed rows as four text columns.
SELECT md5(CAST(source_partition AS VARCHAR) || ':' || CAST(source_offset AS VARCHAR) || '_'
           || source_topic || '_' || coalesce(raw_payload, 'None') || '_'
           || strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d %H:%M:%S.%f')) AS rowid,
       source_topic,
       coalesce(raw_payload, 'None') AS raw_payload,
       strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d %H:%M:%S.%f') AS landed_at
FROM landed_messages
