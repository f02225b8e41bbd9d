WITH ${paid}
SELECT order_id, merchant_id, business_date, order_state,
    if(cancelled, 'PAYMENT_NOT_CANCELLED', 'ORDER_NOT_CANCELLED') AS finding,
    approved_count, cancelled_count, approved_amount, cancelled_amount
FROM paid
WHERE if(cancelled, approved_count > 0, approved_count = 0 AND cancelled_count > 0)
