WITH ${sold},
${idle}
SELECT *, (business_date - last_sold_date)::INT AS idle_days
FROM idle
