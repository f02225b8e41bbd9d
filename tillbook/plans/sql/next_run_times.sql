WITH ${hours},
clocks AS (
    SELECT *, timezone(zone_name, TIMESTAMPTZ '2025-04-01 14:30:00+00') AS local_now FROM hours WHERE is_active
),
candidates AS (SELECT *, local_now::DATE + unnest([-2, -1, 0, 1]) AS business_date FROM clocks),
open_dates AS (
    SELECT merchant_id, business_date + closes + INTERVAL 60 MINUTE AS scheduled_at
    FROM candidates ANTI JOIN (FROM batch_runs WHERE status = 'SUCCESS') USING (merchant_id, business_date)
)
SELECT merchant_id,
    count(*) FILTER (scheduled_at <= local_now) AS overdue_dates,
    count(*) FILTER (scheduled_at > local_now) AS planned_dates,
    min(timezone('UTC', timezone(zone_name, scheduled_at))) FILTER (scheduled_at > local_now) AS next_planned_at,
    if(overdue_dates > 0 OR planned_dates = 0, 3600,
        greatest(date_diff('second', TIMESTAMP '2025-04-01 14:30:00', next_planned_at), 1)) AS wait_seconds
FROM clocks LEFT JOIN open_dates USING (merchant_id)
GROUP BY ROLLUP (merchant_id)
