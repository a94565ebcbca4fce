-- uses: metadata_versions
SELECT sha256(label_text) AS label_hash, label_text, count(*) AS n_patches, count(DISTINCT labels) AS n_orders
FROM (
    SELECT labels, coalesce(array_to_string(list_sort(labels), '-'), '') AS label_text
    FROM metadata_versions WHERE is_latest AND image_prefix IS NOT NULL AND labels IS NOT NULL
)
GROUP BY label_text
