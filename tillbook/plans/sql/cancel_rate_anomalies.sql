WITH ${orders},
${days},
compared AS (
    SELECT t.merchant_id, t.business_date, t.all_orders AS orders_count, t.cancelled_orders AS cancelled_count,
        t.cancelled_orders / t.all_orders AS cancel_rate,
        count(*)::INT AS baseline_days, avg(b.cancelled_orders / b.all_orders) AS baseline_rate
    FROM days t JOIN days b ON b.merchant_id = t.merchant_id AND t.business_date - b.business_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, cancel_rate / baseline_rate AS rate_ratio
FROM compared
WHERE baseline_rate > 0 AND rate_ratio > 2 - 1e-9
