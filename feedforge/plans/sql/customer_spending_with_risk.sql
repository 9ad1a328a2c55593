-- Each Customer vertex with its de-duplicated curated spending and risk score.
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raw_ref_id
                                              ORDER BY structured_at, user_id, merchant_id, amount) rn
                 FROM structured_history WHERE raw_ref_id IS NOT NULL) WHERE rn = 1),
spend AS (SELECT user_id, count(*) AS tx_count, sum(CAST(amount AS DECIMAL(38,2))) AS total_amount,
                 count(DISTINCT merchant_id) AS merchants FROM h GROUP BY user_id),
risk AS (SELECT id, CASE WHEN regexp_full_match(properties['risk_score'],
                              '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                         THEN TRY_CAST(trim(properties['risk_score']) AS DOUBLE) END AS risk
         FROM graph_vertices WHERE label = 'Customer')
SELECT r.id AS customer_id, r.risk AS risk_score, coalesce(s.tx_count, 0) AS tx_count,
       coalesce(s.total_amount, 0) AS total_amount, coalesce(s.merchants, 0) AS merchants
FROM risk r LEFT JOIN spend s ON s.user_id = r.id
