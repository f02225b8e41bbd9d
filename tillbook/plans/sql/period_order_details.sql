WITH ${hours},
${periods}
SELECT o.merchant_id, period_type, period, o.business_date, order_id, order_number, order_state, source,
    coalesce(strftime(timezone(zone_name, timezone('UTC', created_at)), '%Y-%m-%d %H:%M:%S'), '') AS created_at,
    coalesce(strftime(timezone(zone_name, timezone('UTC', completed_at)), '%Y-%m-%d %H:%M:%S'), '') AS completed_at,
    coalesce(strftime(timezone(zone_name, timezone('UTC', cancelled_at)), '%Y-%m-%d %H:%M:%S'), '') AS cancelled_at,
    list_price, discount_amount, tax_amount, supply_amount, tax_exempt_amount, total_amount,
    item_title, item_code, category_title, dining_option,
    quantity, unit_price, option_amount, line_discount_amount, line_total_amount
FROM pos_orders o
JOIN hours USING (merchant_id)
JOIN periods USING (business_date)
LEFT JOIN pos_order_lines USING (order_id)
