WITH newest AS (
    SELECT * EXCLUDE (file_bytes), sha256(file_bytes) AS checksum FROM report_files
    WHERE file_bytes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id, period_start, report_type ORDER BY exported_at DESC, file_id DESC
    ) = 1
),
pairs AS (
    SELECT f.file_id, u.upload_id, u.run_id, u.uploaded_at,
        coalesce(f.target_folder_id = u.drive_folder_id, true) AS same_folder,
        CASE
            WHEN same_folder AND u.checksum = f.checksum THEN 1
            WHEN u.checksum = f.checksum THEN 2
            WHEN same_folder AND u.file_name = f.file_name THEN 3
        END AS rule
    FROM newest f JOIN report_uploads u
        ON u.merchant_id = f.merchant_id AND u.business_date = f.period_start AND u.report_type = f.report_type
),
matches AS (
    FROM pairs WHERE rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY rule, uploaded_at DESC, upload_id DESC) = 1
)
SELECT merchant_id, period_start, report_type, file_id, checksum,
    coalesce(['SKIP', 'CONFLICT', 'UPDATE'][rule], 'INSERT') AS outcome, upload_id AS matched_upload_id,
    if(rule <= 2, m.run_id, f.run_id) AS manifest_run_id
FROM newest f LEFT JOIN matches m USING (file_id)
