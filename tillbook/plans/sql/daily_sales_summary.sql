WITH ${orders},
${days}
SELECT merchant_id, business_date, sales AS gross_sales, sales - cancelled_sales AS net_sales,
    completed_orders AS orders_count, cancelled_orders AS cancelled_orders_count,
    cancelled_orders / all_orders AS cancel_rate,
    coalesce(sales / nullif(completed_orders, 0), 0) AS avg_order_value,
    discounts AS discount_amount, coalesce(discounts / nullif(list_prices, 0), 0) AS discount_rate,
    tax_amount, supply_amount
FROM days
