-- Orders, stated totals and orders without amount per currency and payment method.
SELECT transaction.currency AS currency, transaction.payment_method AS payment_method,
       count(*) AS orders,
       coalesce(sum(CAST(transaction.amount AS DECIMAL(38,2))), 0) AS amount_total,
       count(*) FILTER (WHERE transaction.amount IS NULL) AS without_amount
FROM order_docs GROUP BY 1, 2
