flagged_payments AS (
    SELECT *,
        coalesce(nullif(payment_method, ''), 'UNDEFINED') AS method,
        NOT contains(upper(state), 'CANCEL') AS approved
    FROM pos_payments
)
