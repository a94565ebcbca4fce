-- uses: listed, metadata_versions, respelled_versions
SELECT image_prefix, new_labels AS labels, [multi_hot] AS binarized_labels,
       [has_cloud_and_shadow] AS has_cloud_and_shadow_target
FROM respelled_versions WHERE is_latest
