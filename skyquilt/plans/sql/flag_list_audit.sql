-- uses: metadata_versions
SELECT list_name, count(*) AS n_lines, count(*) - count(image_prefix) AS n_blank,
       count(image_prefix) - count(DISTINCT image_prefix) AS n_repeats,
       count(DISTINCT image_prefix) FILTER (labels IS NOT NULL) AS n_matched,
       count(DISTINCT image_prefix) FILTER (labels IS NULL) AS n_unknown,
       n_matched = n_lines AS ok
FROM key_lists LEFT JOIN (SELECT * FROM metadata_versions WHERE is_latest) USING (image_prefix)
GROUP BY list_name
