-- Orders rebuilt from their flattened lines: lines in order, an order without lines gets an empty list.
SELECT order_id, customer_id, transaction,
       coalesce(list_transform(line_items, lambda x: coalesce(x, {'sku': NULL::VARCHAR, 'quantity': NULL::BIGINT, 'price': NULL::DOUBLE})), []) AS line_items,
       metadata
FROM order_docs
