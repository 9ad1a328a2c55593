-- SKU pairs sharing at least five orders.
WITH lines AS (SELECT order_id, unnest(line_items) AS l FROM order_docs),
s AS (SELECT DISTINCT order_id, l.sku AS sku FROM lines WHERE l.sku IS NOT NULL)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
FROM s a JOIN s b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY 1, 2 HAVING count(*) >= 5
