flagged_orders AS (
    SELECT *,
        upper(order_state) IN ('COMPLETED', 'DONE', 'APPROVED', 'PAID') AS completed,
        contains(upper(order_state), 'CANCEL') AS cancelled
    FROM pos_orders
)
