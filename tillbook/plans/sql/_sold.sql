${orders},
sold AS (
    SELECT o.merchant_id, o.business_date, l.* EXCLUDE (merchant_id, business_date)
    FROM flagged_orders o JOIN pos_order_lines l USING (order_id)
    WHERE completed
),
item_days AS (
    SELECT merchant_id, business_date, item_title, category_title,
        sum(quantity)::BIGINT AS quantity, sum(line_total_amount)::BIGINT AS sales
    FROM sold GROUP BY ALL
),
${days}
