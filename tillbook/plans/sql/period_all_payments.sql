WITH ${hours},
${periods}
SELECT period_type, period, payment_id, order_id, merchant_id, business_date, state, source_type, payment_method,
    amount, tax_amount, supply_amount, tax_exempt_amount, approved_no,
    coalesce(strftime(timezone(zone_name, timezone('UTC', approved_at)), '%Y-%m-%d %H:%M:%S'), '') AS approved_at,
    coalesce(strftime(timezone(zone_name, timezone('UTC', cancelled_at)), '%Y-%m-%d %H:%M:%S'), '') AS cancelled_at,
    coalesce(strftime(timezone(zone_name, timezone('UTC', created_at)), '%Y-%m-%d %H:%M:%S'), '') AS created_at,
    coalesce(strftime(timezone(zone_name, timezone('UTC', updated_at)), '%Y-%m-%d %H:%M:%S'), '') AS updated_at
FROM pos_payments JOIN hours USING (merchant_id) JOIN periods USING (business_date)
