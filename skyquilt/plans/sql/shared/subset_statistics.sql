-- The band statistics of the eight named subsets.
SELECT subset_name, band, count(DISTINCT image_prefix) AS n_patches,
       avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM cube_values JOIN (
    SELECT 'all' AS subset_name, image_prefix FROM sound_cubes
    UNION SELECT 'all_cloud', image_prefix FROM key_lists WHERE list_name = 'cloud_and_shadow'
    UNION SELECT 'all_large', image_prefix FROM lines WHERE dataset = 'large'
    UNION SELECT 'no_cloud_' || dataset, image_prefix FROM lines
          WHERE dataset IN ('large', 'small') AND class_label = 'no_cloud_and_shadow'
    UNION SELECT 'cloud_small', image_prefix FROM lines WHERE dataset = 'small' AND class_label = 'has_cloud_and_shadow'
    UNION SELECT dataset || '_train', image_prefix FROM lines WHERE dataset IN ('large', 'small') AND set_name = 'TRAIN'
) USING (image_prefix)
GROUP BY subset_name, band
