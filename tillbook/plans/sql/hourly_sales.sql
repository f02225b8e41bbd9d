WITH ${orders},
${hours},
hourly AS (
    SELECT merchant_id, business_date, hour(timezone(zone_name, timezone('UTC', created_at)))::INT AS local_hour,
        sum(if(completed, total_amount, 0))::BIGINT AS sales_amount,
        count(*) FILTER (completed) AS orders_count,
        count(*) FILTER (cancelled) AS cancelled_orders_count
    FROM flagged_orders JOIN hours USING (merchant_id)
    WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    coalesce(sales_amount / nullif(orders_count, 0), 0) AS avg_order_value,
    coalesce(sales_amount / nullif(sum(sales_amount) OVER same_day, 0), 0) AS sales_share
FROM hourly
WINDOW same_day AS (PARTITION BY merchant_id, business_date)
