WITH placed AS (
    SELECT f.*,
        'uploads/merchant_' || merchant_id || '_' || replace(replace(merchant_name, '/', '_'), ' ', '_') || '/'
            || CASE period_type
                WHEN 'daily' THEN strftime(period_start, '%Y/%m/%Y-%m-%d')
                WHEN 'weekly' THEN strftime(period_start, '%G/weekly/%G-W%V')
                WHEN 'monthly' THEN strftime(period_start, '%Y/%m')
                WHEN 'yearly' THEN strftime(period_start, '%Y')
            END AS folder
    FROM report_files f JOIN merchants USING (merchant_id)
    WHERE file_bytes IS NOT NULL AND file_name <> '' AND NOT contains(file_name, '/')
)
SELECT folder || '/' || file_name AS drive_file_id, folder AS drive_folder_id, file_id, merchant_id,
    octet_length(file_bytes) AS file_size_bytes, sha256(file_bytes) AS checksum
FROM placed
WHERE folder IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY exported_at DESC, file_id DESC) = 1
