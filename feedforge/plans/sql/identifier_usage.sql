-- Customers, edges and time range per identifier.
SELECT dst, type, count(DISTINCT src) AS customers, count(*) AS edges,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM graph_edges GROUP BY dst, type
