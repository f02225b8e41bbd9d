WITH ${sold},
${payments},
by_lines AS (SELECT merchant_id, business_date, sum(line_total_amount) AS lines_total FROM sold GROUP BY ALL),
by_payments AS (
    SELECT merchant_id, business_date,
        sum(amount) FILTER (approved) AS taken, sum(amount) FILTER (NOT approved) AS voided
    FROM flagged_payments GROUP BY ALL
),
totals AS (
    SELECT merchant_id, business_date,
        coalesce(sales, 0) AS order_sales, coalesce(cancelled_sales, 0) AS cancelled_sales,
        coalesce(lines_total, 0)::BIGINT AS item_sales,
        coalesce(taken, 0)::BIGINT AS approved_payments, coalesce(voided, 0)::BIGINT AS cancelled_payments
    FROM days
    LEFT JOIN by_lines USING (merchant_id, business_date)
    FULL JOIN by_payments USING (merchant_id, business_date)
)
SELECT *, item_sales - order_sales AS item_gap, approved_payments - order_sales AS payment_gap,
    cancelled_payments - cancelled_sales AS cancel_gap
FROM totals
