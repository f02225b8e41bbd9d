WITH ${orders},
${periods},
items AS (
    SELECT o.merchant_id, period_type, period, item_title, item_code, category_title,
        count(DISTINCT order_id) AS orders_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
        coalesce(sum(line_total_amount), 0)::BIGINT AS sales_amount
    FROM flagged_orders o JOIN periods USING (business_date) LEFT JOIN pos_order_lines USING (order_id)
    WHERE completed GROUP BY ALL
)
SELECT *,
    coalesce(sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY merchant_id, period), 0), 0) AS sales_share,
    coalesce(sales_amount / nullif(quantity_sold, 0), 0) AS avg_unit_price
FROM items
