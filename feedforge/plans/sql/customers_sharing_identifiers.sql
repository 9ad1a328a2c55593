-- Customer pairs sharing a quiet address or device, with risk scores.
WITH links AS (SELECT DISTINCT src, dst, type FROM graph_edges),
quiet AS (SELECT dst, type FROM links GROUP BY dst, type HAVING count(*) <= 50),
ok AS (SELECT l.* FROM links l JOIN quiet q USING (dst, type)),
risk AS (SELECT id, CASE WHEN regexp_full_match(properties['risk_score'],
                              '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                         THEN TRY_CAST(trim(properties['risk_score']) AS DOUBLE) END AS risk
         FROM graph_vertices WHERE label = 'Customer'),
pairs AS (
  SELECT a.src AS customer_a, b.src AS customer_b,
         count(*) FILTER (WHERE a.type = 'ACCESSED_FROM') AS shared_ips,
         count(*) FILTER (WHERE a.type = 'REGISTERED_DEVICE') AS shared_devices
  FROM ok a JOIN ok b ON a.dst = b.dst AND a.type = b.type AND a.src < b.src
  GROUP BY 1, 2)
SELECT p.*, ra.risk AS risk_a, rb.risk AS risk_b
FROM pairs p LEFT JOIN risk ra ON ra.id = p.customer_a LEFT JOIN risk rb ON rb.id = p.customer_b
