WITH ${paid}
SELECT order_id, merchant_id, business_date,
    CASE
        WHEN approved_count = 0 THEN 'UNPAID'
        WHEN total_amount <> approved_amount THEN 'AMOUNT'
        ELSE 'TAX'
    END AS finding,
    approved_count AS approved_payments,
    total_amount, approved_amount AS paid_amount, total_amount - approved_amount AS amount_difference,
    tax_amount, approved_tax AS paid_tax, tax_amount - approved_tax AS tax_difference
FROM paid
WHERE completed AND (total_amount <> approved_amount OR tax_amount <> approved_tax)
