-- uses: latest_band_files, metadata_versions
SELECT image_prefix, n_files, n_bytes, last_modified,
       list_filter(['02', '03', '04'],
           lambda band: NOT list_contains(images, image_prefix || '/' || image_prefix || '_B' || band || '.tif')
       ) AS missing_bands,
       has_metadata
FROM (
    SELECT split_part(file_path, '/', 1) AS image_prefix, count(*) AS n_files,
           coalesce(sum(size), 0)::BIGINT AS n_bytes,
           max(modified_at) AS last_modified, list(image) AS images, bool_or(is_metadata) AS has_metadata
    FROM (
        SELECT file_path, modified_at, octet_length(payload) AS size, file_path AS image, false AS is_metadata
        FROM latest_band_files
        UNION ALL
        SELECT file_path, modified_at, strlen(body), '', image_prefix IS NOT NULL FROM metadata_versions WHERE is_latest
    )
    WHERE len(string_split(file_path, '/')) = 2 AND NOT contains(file_path, '/._')
    GROUP BY 1
)
