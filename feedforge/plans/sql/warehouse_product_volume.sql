-- Orders, units and revenue per warehouse and product.
WITH lines AS (
  SELECT order_id, metadata.fulfillment_warehouse AS warehouse, unnest(line_items) AS l
  FROM order_docs)
SELECT warehouse, l.sku AS sku, count(DISTINCT order_id) AS orders,
       coalesce(sum(l.quantity), 0) AS units,
       coalesce(sum(l.quantity * CAST(l.price AS DECIMAL(38,2))), 0) AS revenue
FROM lines WHERE l IS NOT NULL
GROUP BY 1, 2
