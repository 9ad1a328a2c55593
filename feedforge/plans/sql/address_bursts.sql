-- Customer pairs accessing one quiet address within ten minutes.
WITH acc AS (SELECT DISTINCT src, dst, ts FROM graph_edges
             WHERE type = 'ACCESSED_FROM' AND ts IS NOT NULL),
quiet AS (SELECT dst FROM acc GROUP BY dst HAVING count(DISTINCT src) <= 50)
SELECT a.src AS customer_a, b.src AS customer_b, a.dst AS address, count(*) AS pairs,
       min(abs(epoch_us(a.ts) - epoch_us(b.ts))) / 1e6 AS min_gap_seconds
FROM acc a JOIN acc b ON a.dst = b.dst AND a.src < b.src
WHERE a.dst IN (SELECT dst FROM quiet) AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000
GROUP BY 1, 2, 3
