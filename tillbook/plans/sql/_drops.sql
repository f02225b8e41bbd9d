drops AS (
    SELECT d.merchant_id, d.business_date, b.item_title, b.category_title,
        coalesce(t.quantity, 0) AS quantity_sold, b.quantity AS baseline_quantity,
        coalesce(t.quantity, 0) / b.quantity - 1 AS change_rate, b.sales - coalesce(t.sales, 0) AS lost_sales
    FROM days d
    JOIN item_days b ON b.merchant_id = d.merchant_id AND b.business_date = d.business_date - 7
    LEFT JOIN item_days t ON t.merchant_id = d.merchant_id AND t.business_date = d.business_date
        AND t.item_title = b.item_title AND t.category_title = b.category_title
    WHERE b.quantity > 0 AND 10 * coalesce(t.quantity, 0) <= 7 * b.quantity
)
