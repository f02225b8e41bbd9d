SELECT order_id, merchant_id, business_date, discount_amount AS old_discount, abs(discount_amount) AS new_discount,
    (SELECT count(*) FROM pos_order_lines l WHERE l.order_id = o.order_id AND line_discount_amount < 0)
        AS lines_repaired,
    list_price - abs(discount_amount) = total_amount AS is_balanced
FROM pos_orders o
WHERE discount_amount < 0 OR order_id IN (SELECT order_id FROM pos_order_lines WHERE line_discount_amount < 0)
