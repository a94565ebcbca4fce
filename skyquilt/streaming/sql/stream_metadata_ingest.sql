-- uses: listed, metadata_versions, respelled_versions
SELECT image_prefix, modified_at, new_labels AS labels,
       sha256(coalesce(array_to_string(new_labels, '-'), '')) AS labels_sha256_hexdigest,
       multi_hot AS binarized_labels, has_snow, has_cloud_and_shadow
FROM respelled_versions QUALIFY row_number() OVER (PARTITION BY image_prefix ORDER BY modified_at DESC) = 1
