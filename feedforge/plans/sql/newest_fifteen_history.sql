-- The fifteen newest history rows, oldest first.
WITH last AS (
  SELECT * FROM structured_history
  ORDER BY structured_at DESC, raw_ref_id DESC NULLS LAST, user_id DESC NULLS LAST,
           merchant_id DESC NULLS LAST, amount DESC NULLS LAST
  LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY structured_at, raw_ref_id NULLS FIRST, user_id NULLS FIRST,
                                merchant_id NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS pos,
       raw_ref_id, user_id, merchant_id, amount, structured_at
FROM last
