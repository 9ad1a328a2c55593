-- Landed rows whose id is not among the curated ids.
WITH ids AS (
  SELECT md5(CAST(source_partition AS VARCHAR) || ':' || CAST(source_offset AS VARCHAR) || '_'
             || source_topic || '_' || coalesce(raw_payload, 'None') || '_'
             || strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d %H:%M:%S.%f')) AS raw_ref_id,
         source_topic, source_partition, source_offset, landed_at, raw_payload
  FROM landed_messages)
SELECT * FROM ids
WHERE raw_ref_id NOT IN (SELECT raw_ref_id FROM structured_history WHERE raw_ref_id IS NOT NULL)
