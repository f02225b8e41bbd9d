WITH ${sold},
${hours},
${peaks},
${drops},
${idle},
rates AS (
    SELECT merchant_id, business_date, 'CANCEL_RATE' AS alert_type, 'cancel_rate' AS metric_name,
        cancelled_orders AS part, all_orders AS whole, 5 AS percent_limit
    FROM days
    UNION ALL
    SELECT merchant_id, business_date, 'DISCOUNT_RATE', 'discount_rate', discounts, list_prices, 15 FROM days
    UNION ALL
    SELECT merchant_id, business_date, 'PEAK_CONCENTRATION', 'peak_share', peak_sales, day_sales, 50 FROM peaks
),
falls AS (
    SELECT merchant_id, business_date, 'ITEM_DROP' AS alert_type, item_title, category_title,
        'quantity_sold' AS metric_name, 'The quantity sold' AS subject,
        quantity_sold AS today, baseline_quantity AS earlier
    FROM drops
    UNION ALL
    SELECT t.merchant_id, t.business_date, 'SALES_DROP', NULL, NULL, 'gross_sales', 'Sales', t.sales, w.sales
    FROM days t JOIN days w ON w.merchant_id = t.merchant_id AND w.business_date = t.business_date - 7
    WHERE w.sales > 0 AND 10 * t.sales <= 8 * w.sales
)
SELECT merchant_id, business_date, alert_type, item_title, category_title,
    if(2 * today <= earlier, 'HIGH', 'MEDIUM') AS severity, metric_name,
    today::DOUBLE AS metric_value, earlier::DOUBLE AS baseline_value,
    format('{} fell to {} from {} on the same weekday last week', subject, today, earlier) AS message
FROM falls
UNION ALL
SELECT merchant_id, business_date, alert_type, NULL, NULL,
    if(200 * part > 3 * percent_limit * whole, 'HIGH', 'MEDIUM'), metric_name, part / whole, percent_limit / 100,
    format('The {} is {} in {}, above the limit of {}%', replace(metric_name, '_', ' '), part, whole, percent_limit)
FROM rates
WHERE whole > 0 AND 100 * part > percent_limit * whole
UNION ALL
SELECT merchant_id, business_date, 'LOW_PERFORMER', item_title, category_title, 'LOW', 'quantity_7d', quantity_7d, 0,
    format('Sold {} in the last seven days', quantity_7d)
FROM idle
