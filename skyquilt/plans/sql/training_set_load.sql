-- uses: listed, metadata_versions, lines
SELECT line_no, dataset, set_name, row_number() OVER (PARTITION BY dataset, set_name ORDER BY line_no) AS ordinal,
       image_prefix, 'npy_image_files/' || image_prefix || '.npy' AS image_path, labels,
       [coalesce(cloud, 0)] AS cloud_target
FROM lines JOIN metadata_versions USING (image_prefix) LEFT JOIN listed USING (image_prefix)
WHERE dataset IN ('small', 'large') AND usable AND is_latest AND labels IS NOT NULL
