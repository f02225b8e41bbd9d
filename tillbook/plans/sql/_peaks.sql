ranked_hours AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, business_date ORDER BY hour_sales DESC, local_hour) AS place
    FROM (
        SELECT merchant_id, business_date,
            hour(timezone(zone_name, timezone('UTC', created_at)))::INT AS local_hour, sum(total_amount) AS hour_sales
        FROM flagged_orders JOIN hours USING (merchant_id)
        WHERE completed AND created_at IS NOT NULL GROUP BY ALL
    )
),
peaks AS (
    SELECT merchant_id, business_date, sales AS day_sales,
        min(local_hour) FILTER (place = 1) AS first_hour,
        min(local_hour) FILTER (place = 2) AS second_hour,
        sum(if(place <= 2, hour_sales, 0))::BIGINT AS peak_sales
    FROM days LEFT JOIN ranked_hours USING (merchant_id, business_date)
    WHERE sales > 0 GROUP BY ALL
)
