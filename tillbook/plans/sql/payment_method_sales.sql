WITH ${payments},
methods AS (
    SELECT merchant_id, business_date, method AS payment_method,
        sum(if(approved, amount, 0))::BIGINT AS approved_amount,
        sum(if(approved, 0, amount))::BIGINT AS cancelled_amount,
        sum(if(approved, amount, -amount))::BIGINT AS net_payment_amount,
        count(*) AS payments_count,
        sum(if(approved, supply_amount, 0))::BIGINT AS supply_amount,
        sum(if(approved, p.tax_amount, 0))::BIGINT AS tax_amount,
        sum(if(approved, tax_exempt_amount, 0))::BIGINT AS tax_exempt_amount,
        sum(if(approved, 0, p.tax_amount))::BIGINT AS cancelled_tax_amount
    FROM flagged_payments p GROUP BY ALL
)
SELECT *, coalesce(approved_amount / nullif(sum(approved_amount) OVER same_day, 0), 0) AS share
FROM methods
WINDOW same_day AS (PARTITION BY merchant_id, business_date)
