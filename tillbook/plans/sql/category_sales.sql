WITH ${sold},
categories AS (
    SELECT merchant_id, business_date, category_title, sum(line_total_amount)::BIGINT AS sales_amount,
        sum(quantity)::BIGINT AS quantity_sold, count(DISTINCT order_id) AS orders_count
    FROM sold GROUP BY ALL
)
SELECT *, coalesce(sales_amount / nullif(sum(sales_amount) OVER same_day, 0), 0) AS sales_share
FROM categories
WINDOW same_day AS (PARTITION BY merchant_id, business_date)
