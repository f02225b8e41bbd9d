WITH ${sold}
SELECT t.merchant_id, t.business_date, t.item_title, t.category_title,
    t.quantity AS quantity_sold, t.sales AS sales_amount,
    coalesce(t.sales / nullif(sum(t.sales) OVER (PARTITION BY t.merchant_id, t.business_date), 0), 0) AS sales_share,
    coalesce(t.sales / nullif(t.quantity, 0), 0) AS avg_unit_price,
    t.quantity - coalesce(y.quantity, 0) AS dod_quantity_change,
    t.sales / nullif(w.sales, 0) - 1 AS wow_sales_growth_rate
FROM item_days t
LEFT JOIN item_days y ON y.merchant_id = t.merchant_id AND y.business_date = t.business_date - 1
    AND y.item_title = t.item_title AND y.category_title = t.category_title
LEFT JOIN item_days w ON w.merchant_id = t.merchant_id AND w.business_date = t.business_date - 7
    AND w.item_title = t.item_title AND w.category_title = t.category_title
