WITH entries AS (
    FROM batch_runs WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id, business_date ORDER BY finished_at DESC NULLS LAST, started_at DESC, run_id DESC
    ) = 1
),
order_counts AS (SELECT merchant_id, business_date, count(*) AS order_rows FROM pos_orders GROUP BY ALL),
payment_counts AS (SELECT merchant_id, business_date, count(*) AS payment_rows FROM pos_payments GROUP BY ALL)
SELECT merchant_id, business_date, if(run_id IS NULL, 'NO_SUCCESSFUL_RUN', 'COUNT_DIFFERS') AS finding, run_id,
    orders_count::BIGINT AS ledger_orders, payments_count::BIGINT AS ledger_payments,
    coalesce(order_rows, 0) AS stored_orders, coalesce(payment_rows, 0) AS stored_payments
FROM entries
FULL JOIN order_counts USING (merchant_id, business_date)
FULL JOIN payment_counts USING (merchant_id, business_date)
WHERE run_id IS NULL OR ledger_orders <> stored_orders OR ledger_payments <> stored_payments
