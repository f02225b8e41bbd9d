WITH ${paid}
SELECT merchant_id, business_date,
    count(*) AS completed_orders,
    count(*) FILTER (total_amount <> approved_amount) AS mismatched_orders,
    sum(abs(total_amount - approved_amount))::BIGINT AS mismatch_amount,
    mismatched_orders / completed_orders AS mismatch_rate,
    200 * mismatched_orders > completed_orders AS is_alert
FROM paid
WHERE completed
GROUP BY GROUPING SETS ((merchant_id, business_date), (business_date))
