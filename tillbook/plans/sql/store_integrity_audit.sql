WITH examined AS (
    SELECT 'pos_order_lines' AS table_name, c.line_id::VARCHAR AS row_id, c.merchant_id, c.business_date,
        c.order_id AS parent_id, p.merchant_id AS parent_merchant, p.business_date AS parent_date
    FROM pos_order_lines c LEFT JOIN pos_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'pos_payments', c.payment_id, c.merchant_id, c.business_date, c.order_id, p.merchant_id, p.business_date
    FROM pos_payments c LEFT JOIN pos_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'report_uploads', c.upload_id, c.merchant_id, c.business_date, c.run_id, p.merchant_id, NULL
    FROM report_uploads c LEFT JOIN batch_runs p ON p.run_id = c.run_id
    UNION ALL
    SELECT 'pos_orders', c.order_id, c.merchant_id, c.business_date, c.merchant_id::VARCHAR, p.merchant_id, NULL
    FROM pos_orders c LEFT JOIN merchants p ON p.merchant_id = c.merchant_id
    UNION ALL
    SELECT 'batch_runs', c.run_id, c.merchant_id, c.business_date, c.merchant_id::VARCHAR, p.merchant_id, NULL
    FROM batch_runs c LEFT JOIN merchants p ON p.merchant_id = c.merchant_id
)
SELECT table_name, row_id, merchant_id, business_date, parent_id,
    CASE WHEN parent_merchant IS NULL THEN 'NO_PARENT' WHEN parent_merchant <> merchant_id THEN 'OTHER_MERCHANT'
        WHEN parent_date <> business_date THEN 'OTHER_DATE' END AS finding
FROM examined
WHERE finding IS NOT NULL
