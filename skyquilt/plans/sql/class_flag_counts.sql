-- uses: listed, metadata_versions, respelled_versions
SELECT class_name, count(image_prefix) AS n_patches,
       count(*) FILTER (has_cloud_and_shadow = 1) AS n_cloud, count(*) FILTER (has_snow = 1) AS n_snow,
       count(*) FILTER (has_cloud_and_shadow = 0 AND has_snow = 0) AS n_clean
FROM land_classes
LEFT JOIN (SELECT *, unnest(list_distinct(new_labels)) AS class_name FROM respelled_versions WHERE is_latest)
    USING (class_name)
GROUP BY class_name
