-- uses: metadata_versions
SELECT label_text, count(DISTINCT image_prefix) AS n_patches, min(image_prefix) AS first_prefix
FROM (SELECT image_prefix, unnest(labels) AS label_text FROM metadata_versions WHERE is_latest)
WHERE image_prefix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM land_classes WHERE label_text IN (class_name, old_spelling))
GROUP BY label_text
