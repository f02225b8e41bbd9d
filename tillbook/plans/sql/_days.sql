days AS (
    SELECT merchant_id, business_date,
        count(*) AS all_orders,
        count(*) FILTER (completed) AS completed_orders,
        count(*) FILTER (cancelled) AS cancelled_orders,
        sum(if(completed, total_amount, 0))::BIGINT AS sales,
        sum(if(cancelled, total_amount, 0))::BIGINT AS cancelled_sales,
        sum(if(completed, abs(discount_amount), 0))::BIGINT AS discounts,
        sum(if(completed, list_price, 0))::BIGINT AS list_prices,
        sum(if(completed, tax_amount, 0))::BIGINT AS tax_amount,
        sum(if(completed, supply_amount, 0))::BIGINT AS supply_amount
    FROM flagged_orders GROUP BY ALL
)
