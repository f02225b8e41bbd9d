WITH ${orders},
${days},
compared AS (
    SELECT t.merchant_id, t.business_date, t.sales, count(*) AS n, sum(b.sales) AS total
    FROM days t JOIN days b ON b.merchant_id = t.merchant_id AND t.business_date - b.business_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT merchant_id, business_date, if(sales * n >= 3 * total, 'SPIKE', 'DROP') AS anomaly, sales AS gross_sales,
    n::INT AS baseline_days, total / n AS baseline_sales, sales / (total / n) - 1 AS change_rate
FROM compared
WHERE total > 0 AND (sales * n >= 3 * total OR 2 * sales * n <= total)
