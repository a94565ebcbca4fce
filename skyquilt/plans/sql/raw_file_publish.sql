-- uses: latest_band_files, metadata_versions
SELECT target_path, file_path, content_type, size_bytes
FROM (
    SELECT 'raw_rgb/tiff/' || file_path AS target_path, file_path, 'image/tiff' AS content_type,
           octet_length(payload) AS size_bytes, modified_at
    FROM latest_band_files WHERE regexp_matches(file_path, 'B0[234]\.tif$')
    UNION ALL
    SELECT 'raw_rgb/json_metadata/' || split_part(file_path, '/', 2), file_path, 'application/json',
           strlen(body), modified_at
    FROM metadata_versions WHERE is_latest AND ends_with(file_path, '.json')
)
WHERE size_bytes IS NOT NULL AND len(string_split(file_path, '/')) = 2 AND NOT contains(file_path, '/._')
QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY modified_at DESC, file_path DESC) = 1
