idle AS (
    SELECT d.merchant_id, d.business_date, item_title, category_title,
        sum(if(s.business_date > d.business_date - 7, quantity, 0))::BIGINT AS quantity_7d,
        max(s.business_date) FILTER (quantity > 0) AS last_sold_date
    FROM days d JOIN sold s ON s.merchant_id = d.merchant_id AND s.business_date <= d.business_date
    GROUP BY d.merchant_id, d.business_date, item_title, category_title
    HAVING min(s.business_date) <= d.business_date - 7 AND quantity_7d <= 0
)
