-- One history row per non-null id: earliest, then smallest values.
SELECT raw_ref_id, user_id, merchant_id, amount, structured_at
FROM (SELECT *, row_number() OVER (PARTITION BY raw_ref_id
                                   ORDER BY structured_at, user_id, merchant_id, amount) AS rn
      FROM structured_history WHERE raw_ref_id IS NOT NULL)
WHERE rn = 1
