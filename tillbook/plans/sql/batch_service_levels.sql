WITH ${hours},
timed_runs AS (
    -- A skipped or repeated hour takes the earlier offset, which is the one in force an hour before.
    SELECT *, least(timezone('UTC', timezone(zone_name, business_date + closes)),
        timezone('UTC', timezone(zone_name, business_date + closes - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR) AS closed_at
    FROM batch_runs JOIN hours USING (merchant_id)
),
run_months AS (
    SELECT merchant_id, strftime(business_date, '%Y-%m') AS period,
        count(*) FILTER (status <> 'RUNNING') AS runs, count(*) FILTER (status = 'SUCCESS') AS good_runs,
        count(DISTINCT business_date) FILTER (status = 'SUCCESS') AS loaded,
        count(DISTINCT business_date)
            FILTER (status = 'SUCCESS' AND finished_at <= closed_at + INTERVAL 1 HOUR) AS on_time
    FROM timed_runs GROUP BY ALL
),
upload_months AS (
    SELECT merchant_id, strftime(business_date, '%Y-%m') AS period,
        count(*) AS uploads, count(*) FILTER (status = 'SUCCESS') AS good_uploads
    FROM report_uploads GROUP BY ALL
)
SELECT merchant_id, period,
    coalesce(runs, 0) AS runs_count, good_runs / nullif(runs, 0) AS run_success_rate,
    coalesce(uploads, 0) AS uploads_count, good_uploads / uploads AS upload_success_rate,
    coalesce(loaded, 0) AS loaded_dates, coalesce(on_time, 0) AS on_time_dates,
    coalesce(100 * good_runs < 99 * runs OR 100 * good_uploads < 99 * uploads, false) AS below_target
FROM run_months FULL JOIN upload_months USING (merchant_id, period)
