-- One row per order line in array order; orders without lines keep one empty row.
SELECT o.order_id, o.customer_id, CAST(l.line_no AS INTEGER) AS line_no,
       l.item.sku AS sku, l.item.quantity AS quantity, l.item.price AS price,
       o.transaction.amount AS stated_amount, o.transaction.currency AS currency,
       o.transaction.payment_method AS payment_method, o.metadata.created_at AS created_at,
       o.metadata.fulfillment_warehouse AS warehouse
FROM order_docs o
LEFT JOIN LATERAL (SELECT generate_subscripts(o.line_items, 1) AS line_no,
                          unnest(o.line_items) AS item) l ON true
