known_dates AS (
    SELECT business_date FROM pos_orders
    UNION SELECT business_date FROM pos_payments
    UNION SELECT business_date FROM batch_runs
),
periods AS (
    SELECT business_date, 'daily' AS period_type, strftime(business_date, '%Y-%m-%d') AS period,
        business_date AS period_start, INTERVAL 1 DAY AS period_length
    FROM known_dates
    UNION ALL
    SELECT business_date, 'weekly', strftime(business_date, '%G-W%V'),
        date_trunc('week', business_date)::DATE, INTERVAL 7 DAY
    FROM known_dates
    UNION ALL
    SELECT business_date, 'monthly', strftime(business_date, '%Y-%m'),
        date_trunc('month', business_date)::DATE, INTERVAL 1 MONTH
    FROM known_dates
    UNION ALL
    SELECT business_date, 'yearly', strftime(business_date, '%Y'),
        date_trunc('year', business_date)::DATE, INTERVAL 1 YEAR
    FROM known_dates
)
