-- uses: listed, metadata_versions, respelled_versions
SELECT image_prefix, new_labels AS labels,
       sha256(coalesce(array_to_string(new_labels, '-'), '')) AS labels_sha256_hexdigest,
       multi_hot AS binarized_labels, has_snow, has_cloud_and_shadow,
       '[' || has_snow || ']' AS has_snow_target, '[' || has_cloud_and_shadow || ']' AS has_cloud_and_shadow_target
FROM respelled_versions WHERE is_latest
