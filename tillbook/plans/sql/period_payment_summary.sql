WITH ${payments},
${periods},
methods AS (
    SELECT merchant_id, period_type, period, method AS payment_method,
        sum(if(approved, amount, 0))::BIGINT AS approved_amount,
        sum(if(approved, 0, amount))::BIGINT AS cancelled_amount,
        sum(if(approved, amount, -amount))::BIGINT AS net_payment_amount,
        count(*) AS payments_count,
        count(*) FILTER (approved) AS approved_count,
        count(*) FILTER (NOT approved) AS cancelled_count
    FROM flagged_payments JOIN periods USING (business_date) GROUP BY ALL
)
SELECT *,
    coalesce(approved_amount / nullif(sum(approved_amount) OVER (PARTITION BY merchant_id, period), 0), 0) AS share
FROM methods
