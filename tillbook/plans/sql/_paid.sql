${orders},
${payments},
paid AS (
    SELECT o.order_id, o.merchant_id, o.business_date, o.order_state, o.completed, o.cancelled,
        o.total_amount, o.tax_amount,
        count(*) FILTER (approved) AS approved_count,
        count(*) FILTER (NOT approved) AS cancelled_count,
        sum(if(approved, p.amount, 0))::BIGINT AS approved_amount,
        sum(if(NOT approved, p.amount, 0))::BIGINT AS cancelled_amount,
        sum(if(approved, p.tax_amount, 0))::BIGINT AS approved_tax
    FROM flagged_orders o LEFT JOIN flagged_payments p USING (order_id)
    GROUP BY ALL
)
