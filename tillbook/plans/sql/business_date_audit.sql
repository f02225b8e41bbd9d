WITH ${hours},
timed AS (
    SELECT *, timezone(zone_name, timezone('UTC', created_at)) AS local_time,
        business_date + opens AS window_start, business_date + closes + INTERVAL 60 MINUTE AS window_end
    FROM pos_orders JOIN hours USING (merchant_id)
)
SELECT order_id, merchant_id, business_date, local_time,
    local_time::DATE - (local_time < local_time::DATE + opens)::INT AS trading_date,
    if(trading_date = business_date, 'OFF_HOURS', 'WRONG_DATE') AS finding,
    created_at BETWEEN window_start AND window_end AS fits_as_local
FROM timed
WHERE local_time NOT BETWEEN window_start AND window_end
