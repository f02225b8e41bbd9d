SELECT webhook_id, delivery_id, merchant_id, event_type, occurred_at, received_at, payload,
    count(*) OVER (PARTITION BY webhook_id) AS deliveries_count
FROM order_webhooks
WHERE webhook_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY webhook_id ORDER BY received_at, delivery_id) = 1
