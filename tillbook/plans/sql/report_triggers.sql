WITH ${periods}
SELECT merchant_id, period_type, period, period_start, (period_start + period_length)::DATE AS period_end_exclusive,
    count(DISTINCT business_date) AS triggers_count, max(business_date) AS last_trigger_date
FROM batch_runs JOIN periods USING (business_date)
WHERE status = 'SUCCESS' AND CASE period_type
    WHEN 'daily' THEN true
    WHEN 'yearly' THEN business_date = last_day(business_date)
    ELSE dayname(business_date) = 'Sunday'
END
GROUP BY ALL
