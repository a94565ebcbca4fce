-- The valid versions of the patches' metadata, with respelled labels, their multi-hot form and the flags.
SELECT image_prefix, modified_at, is_latest,
       list_transform(labels, lambda name: coalesce(classes[list_position(old_spellings, name)], name)) AS new_labels,
       list_transform(classes, lambda name, place: list_has_any(labels, [name, old_spellings[place]])::INT)
           AS multi_hot,
       coalesce(snow, 0) AS has_snow, coalesce(cloud, 0) AS has_cloud_and_shadow
FROM (
    SELECT *, (SELECT list(class_name ORDER BY class_name) FROM land_classes) AS classes,
              (SELECT list(old_spelling ORDER BY class_name) FROM land_classes) AS old_spellings
    FROM metadata_versions WHERE image_prefix IS NOT NULL AND labels IS NOT NULL
) LEFT JOIN listed USING (image_prefix)
