WITH ${paid},
warnings (order_id, rule_id, observed_value, wording) AS (
    SELECT order_id, 'AMOUNT_MISMATCH', total_amount - approved_amount, 'Total minus approved payments'
    FROM paid WHERE completed AND total_amount <> approved_amount
    UNION ALL
    SELECT order_id, 'TAX_MISMATCH', tax_amount - approved_tax, 'Tax minus the tax of approved payments'
    FROM paid WHERE completed AND tax_amount <> approved_tax
    UNION ALL
    SELECT order_id, 'CANCEL_MISMATCH', if(cancelled, approved_count, cancelled_count),
        'Payments whose state contradicts the order''s'
    FROM paid WHERE if(cancelled, approved_count > 0, approved_count = 0 AND cancelled_count > 0)
    UNION ALL
    SELECT order_id, 'NEGATIVE_DISCOUNT', discount_amount, 'Discount stored with a minus sign'
    FROM pos_orders WHERE discount_amount < 0
    UNION ALL
    SELECT order_id, 'MISSING_CREATED_AT', 1, 'Missing creation time' FROM pos_orders WHERE created_at IS NULL
    UNION ALL
    SELECT order_id, 'UNKNOWN_ITEM', count(*), 'Lines without an item title'
    FROM pos_order_lines WHERE item_title IN ('', 'UNKNOWN') GROUP BY order_id
    UNION ALL
    SELECT order_id, 'UNDEFINED_METHOD', count(*), 'Payments without a method'
    FROM flagged_payments WHERE method = 'UNDEFINED' GROUP BY order_id
)
SELECT order_id, rule_id, merchant_id, business_date, observed_value, wording || ': ' || observed_value AS message
FROM warnings JOIN pos_orders USING (order_id)
