WITH ${orders},
daily AS (
    SELECT merchant_id, business_date, avg(total_amount) AS avg_order_value
    FROM flagged_orders WHERE completed GROUP BY ALL
),
usual AS (
    SELECT merchant_id, avg(avg_order_value) AS mean_value, stddev_samp(avg_order_value) AS stddev_value
    FROM daily GROUP BY ALL
)
SELECT daily.*, mean_value, stddev_value, (avg_order_value - mean_value) / stddev_value AS z_score
FROM daily JOIN usual USING (merchant_id)
WHERE stddev_value > 0 AND abs(z_score) > 3
