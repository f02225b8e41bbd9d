WITH ${hours},
calendar AS (
    SELECT *, unnest(generate_series(DATE '2024-12-01', DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS business_date
    FROM hours WHERE is_active
)
SELECT merchant_id, business_date,
    business_date + opens AS start_local,
    business_date + closes + INTERVAL 60 MINUTE AS end_local,
    -- A skipped or repeated hour takes the earlier offset, which is the one in force an hour before.
    least(timezone('UTC', timezone(zone_name, start_local)),
        timezone('UTC', timezone(zone_name, start_local - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR) AS start_utc,
    least(timezone('UTC', timezone(zone_name, end_local)),
        timezone('UTC', timezone(zone_name, end_local - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR) AS end_utc,
    date_diff('minute', start_utc, end_utc) AS window_minutes,
    end_local > start_local + INTERVAL 1 DAY AS overlaps_next
FROM calendar
