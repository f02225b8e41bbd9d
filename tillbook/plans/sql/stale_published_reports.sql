WITH ${periods},
loaded AS (
    SELECT merchant_id, period_type, period_start, max(finished_at) AS last_loaded_at
    FROM batch_runs JOIN periods USING (business_date)
    WHERE status = 'SUCCESS' AND merchant_id IN (SELECT merchant_id FROM report_uploads) GROUP BY ALL
),
expected AS (
    SELECT *,
        period_type || unnest(['_all_payments', '_order_details', '_item_order_summary', '_payment_summary'])
            AS report_type
    FROM loaded
),
uploaded AS (
    SELECT merchant_id, report_type, business_date AS period_start, max(uploaded_at) AS last_uploaded_at
    FROM report_uploads WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT merchant_id, report_type, period_start, if(last_uploaded_at IS NULL, 'MISSING', 'STALE') AS finding,
    last_loaded_at, last_uploaded_at
FROM expected LEFT JOIN uploaded USING (merchant_id, report_type, period_start)
WHERE last_uploaded_at IS NULL OR last_uploaded_at < last_loaded_at
