-- uses: sound_cubes, cube_values, store_bands, lines
SELECT batch_no, count(DISTINCT line_no)::INT AS n_images, count(*) AS n_values,
       avg(z) AS mean, stddev_pop(z) AS std, min(z) AS min_value, max(z) AS max_value
FROM (
    SELECT line_no, image_prefix, (row_number() OVER (ORDER BY line_no) - 1) // 128 AS batch_no
    FROM lines JOIN sound_cubes USING (image_prefix) WHERE dataset = 'large' AND set_name = 'TRAIN'
) JOIN (
    SELECT image_prefix, coalesce((v - mean) / nullif(std, 0), 0) AS z FROM cube_values JOIN store_bands USING (band)
) USING (image_prefix)
GROUP BY batch_no
