-- Distinct non-null curated ids.
SELECT DISTINCT raw_ref_id FROM structured_history WHERE raw_ref_id IS NOT NULL
