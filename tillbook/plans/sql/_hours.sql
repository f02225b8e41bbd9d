known_merchants AS (
    SELECT merchant_id FROM merchants
    UNION SELECT merchant_id FROM pos_orders
    UNION SELECT merchant_id FROM pos_payments
    UNION SELECT merchant_id FROM batch_runs
),
valid_hours AS (
    SELECT merchant_id, coalesce(is_active, false) AS is_active,
        if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'Asia/Seoul') AS zone_name,
        if(regexp_full_match(business_open_time, '([01]\d|2[0-3]):[0-5]\d'), business_open_time, '09:00') AS open_time,
        if(regexp_full_match(business_close_time, '([01]\d|2[0-3]):[0-5]\d'), business_close_time, '22:00')
            AS close_time
    FROM known_merchants LEFT JOIN merchants USING (merchant_id)
),
hours AS (
    SELECT merchant_id, is_active, zone_name,
        (open_time || ':00')::INTERVAL AS opens,
        (close_time || ':00')::INTERVAL + to_days((close_time <= open_time)::INT) AS closes
    FROM valid_hours
)
