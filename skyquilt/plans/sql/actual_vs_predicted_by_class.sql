-- uses: used, listed, metadata_versions, respelled_versions
SELECT experiment_name, class_name, unnest(['actual', 'pred']) AS series, count(*) AS n_rows,
       unnest([sum(y_actual), sum(y_pred)])::BIGINT AS n_cloud
FROM used
JOIN (SELECT image_prefix, unnest(list_distinct(new_labels)) AS class_name FROM respelled_versions WHERE is_latest)
    USING (image_prefix)
JOIN land_classes USING (class_name)
WHERE set_name = 'TEST' GROUP BY experiment_name, class_name
