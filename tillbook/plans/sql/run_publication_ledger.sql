WITH files AS (
    FROM report_files
    QUALIFY row_number() OVER (
        PARTITION BY run_id, merchant_id, report_type, period_start ORDER BY exported_at DESC, file_id DESC) = 1
),
reports AS (
    SELECT run_id, merchant_id, report_type, period_start FROM report_files
    UNION SELECT run_id, merchant_id, report_type, business_date FROM report_uploads
),
states AS (
    SELECT r.run_id,
        CASE WHEN bool_or(f.file_id IS NOT NULL AND coalesce(octet_length(f.file_bytes), 0) = 0) THEN 'UNWRITTEN'
            WHEN bool_or(u.status = 'SUCCESS') THEN 'PUBLISHED'
            WHEN count(u.upload_id) > 0 THEN 'UPLOAD_FAILED' ELSE 'WAITING' END AS state
    FROM reports r
    LEFT JOIN files f USING (run_id, merchant_id, report_type, period_start)
    LEFT JOIN report_uploads u
        ON u.merchant_id = r.merchant_id AND u.report_type = r.report_type AND u.business_date = r.period_start
        AND if(f.file_id IS NULL, u.run_id = r.run_id, u.checksum = sha256(f.file_bytes))
    GROUP BY r.run_id, r.merchant_id, r.report_type, r.period_start
),
tallies AS (
    SELECT run_id, count(*) FILTER (state <> 'UNWRITTEN') AS written, count(*) FILTER (state = 'PUBLISHED') AS sent,
        count(*) FILTER (state IN ('UNWRITTEN', 'UPLOAD_FAILED')) AS failed, bool_or(state = 'WAITING') AS waits
    FROM states GROUP BY run_id
)
SELECT run_id, merchant_id, business_date, status, coalesce(written, csv_files_count)::INT AS csv_files_count,
    coalesce(sent, 0)::INT AS uploaded_files_count, coalesce(failed, 0)::INT AS failed_reports_count,
    CASE WHEN failed > 0 THEN 'FAILED' WHEN waits THEN 'PENDING' WHEN NOT waits THEN 'SUCCESS'
        ELSE drive_upload_status END AS drive_upload_status
FROM batch_runs LEFT JOIN tallies USING (run_id)
