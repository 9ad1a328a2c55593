-- History after a CSV round trip: every row, with empty-text ids read back as NULL.
SELECT nullif(raw_ref_id, '') AS raw_ref_id, nullif(user_id, '') AS user_id,
       nullif(merchant_id, '') AS merchant_id, amount, structured_at
FROM structured_history
