WITH firsts AS (
    SELECT merchant_id, greatest(min(business_date), DATE '2022-01-01') AS first_date
    FROM (SELECT merchant_id, business_date FROM batch_runs UNION SELECT merchant_id, business_date FROM order_pages)
    WHERE merchant_id IN (SELECT merchant_id FROM merchants WHERE is_active) GROUP BY ALL
),
calendar AS (
    SELECT merchant_id, unnest(generate_series(first_date, DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS business_date
    FROM firsts
),
attempts AS (
    SELECT merchant_id, business_date, count(run_id) AS runs, count(*) FILTER (status = 'SUCCESS') = 0 AS pending
    FROM calendar LEFT JOIN batch_runs USING (merchant_id, business_date) GROUP BY ALL
)
SELECT merchant_id, min(business_date) AS chunk_start, max(business_date) AS chunk_end,
    min(business_date) FILTER (pending) AS fetch_from, max(business_date) FILTER (pending) AS fetch_to,
    count(*) FILTER (pending) AS pending_days, count(*) FILTER (NOT pending) AS skipped_days,
    count(*) FILTER (runs = 0) AS untried_days
FROM attempts
GROUP BY merchant_id, date_trunc('month', business_date)
HAVING pending_days > 0
