-- Orders whose stated amount differs from the exact total of their lines.
WITH eligible AS (
  SELECT * FROM order_docs
  WHERE transaction.amount IS NOT NULL AND len(line_items) > 0
    AND len(list_filter(line_items, lambda x: x IS NULL OR x.quantity IS NULL OR x.price IS NULL)) = 0),
totals AS (
  SELECT order_id, customer_id, CAST(transaction.amount AS DECIMAL(38,2)) AS stated,
         CAST(list_sum(list_transform(line_items,
              lambda x: x.quantity * CAST(x.price AS DECIMAL(38,2)))) AS DECIMAL(38,2)) AS line_total,
         CAST(len(line_items) AS INTEGER) AS lines
  FROM eligible)
SELECT order_id, customer_id, stated, line_total, stated - line_total AS difference, lines
FROM totals WHERE stated <> line_total
