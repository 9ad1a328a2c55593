-- Every history row with the five history columns.
SELECT raw_ref_id, user_id, merchant_id, amount, structured_at FROM structured_history
