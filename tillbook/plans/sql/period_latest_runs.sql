WITH ${periods}
SELECT merchant_id, period_type, period,
    first(run_id ORDER BY finished_at DESC NULLS LAST, started_at DESC, run_id DESC) AS run_id,
    max(finished_at) AS finished_at,
    count(*) AS successful_runs, count(DISTINCT business_date) AS successful_dates,
    max(business_date) AS latest_business_date
FROM batch_runs JOIN periods USING (business_date)
WHERE status = 'SUCCESS' GROUP BY ALL
