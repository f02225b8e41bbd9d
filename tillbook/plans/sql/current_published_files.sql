SELECT merchant_id, business_date, report_type, upload_id, file_name, drive_file_id, checksum, status,
    CASE
        WHEN drive_file_id LIKE 'disabled:%' THEN 'DISABLED'
        WHEN drive_file_id LIKE 'uploads/%' OR drive_file_id LIKE '/app/uploads/%' THEN 'LOCAL'
        ELSE 'REMOTE'
    END AS location_type,
    count(*) OVER report - 1 AS superseded_count,
    (sum(file_size_bytes) OVER report - file_size_bytes)::BIGINT AS superseded_bytes
FROM report_uploads
WINDOW report AS (PARTITION BY merchant_id, business_date, report_type)
QUALIFY row_number() OVER (report ORDER BY uploaded_at DESC, upload_id DESC) = 1
