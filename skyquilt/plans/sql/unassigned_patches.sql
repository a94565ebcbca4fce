-- uses: listed, metadata_versions, lines
SELECT DISTINCT image_prefix,
       CASE WHEN cloud = 1 THEN 'has_cloud_and_shadow' ELSE 'no_cloud_and_shadow' END AS class_label
FROM metadata_versions
ANTI JOIN (SELECT image_prefix FROM lines WHERE dataset = 'small') USING (image_prefix)
LEFT JOIN listed USING (image_prefix)
WHERE image_prefix IS NOT NULL
