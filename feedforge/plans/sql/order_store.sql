-- The order store after loading the snapshot: exactly the snapshot.
SELECT order_id, customer_id, transaction, line_items, metadata FROM order_docs
