WITH decoded AS (
    SELECT *, octet_length(file_bytes) AS size_bytes, try(decode(file_bytes)) AS content FROM report_files
),
cut AS (
    -- Cut at the quotes, every other stretch lies outside them.
    SELECT *, string_split(content, '"') AS stretches,
        list_sum(list_transform(stretches, lambda s, i: (i % 2) * (len(s) - len(replace(s, chr(10), ''))))) AS ended,
        NOT (len(stretches) % 2 = 1 AND ends_with(content, chr(10))) AS has_rest
    FROM decoded
)
SELECT file_id, size_bytes, sha256(file_bytes) AS checksum,
    CASE
        WHEN file_bytes IS NULL THEN 'MISSING'
        WHEN size_bytes = 0 THEN 'EMPTY'
        WHEN content IS NULL THEN 'BAD_ENCODING'
        WHEN NOT starts_with(content, chr(65279)) THEN 'NO_BOM'
        ELSE 'OK'
    END AS verdict,
    if(verdict IN ('OK', 'NO_BOM'), greatest(ended + has_rest::INT - 1, 0), NULL)::BIGINT AS data_rows,
    CASE WHEN size_bytes > 5000000 THEN 'resumable' WHEN size_bytes >= 0 THEN 'multipart' END AS upload_method
FROM cut
