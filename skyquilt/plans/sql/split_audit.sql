-- uses: listed, metadata_versions, lines
SELECT dataset, count(*) AS n_lines,
       count(*) - count(DISTINCT [set_name, image_uri, class_label]) AS n_duplicates,
       count(*) FILTER (set_name IS NULL OR image_uri IS NULL OR class_label IS NULL) AS n_incomplete,
       count(*) FILTER (set_name NOT IN ('TRAIN', 'VALIDATION', 'TEST')) AS n_bad_set,
       count(patch) FILTER (known.image_prefix IS NULL) AS n_unknown,
       count(patch) FILTER (
           class_label <> CASE WHEN cloud = 1 THEN 'has_cloud_and_shadow' ELSE 'no_cloud_and_shadow' END
       ) AS n_wrong_label,
       n_duplicates + n_incomplete + n_bad_set + n_unknown + n_wrong_label = 0 AS ok
FROM lines
LEFT JOIN (SELECT DISTINCT image_prefix FROM metadata_versions) AS known ON known.image_prefix = patch
LEFT JOIN listed ON listed.image_prefix = patch
GROUP BY dataset
