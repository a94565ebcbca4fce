-- uses: sound_cubes, cube_values, listed
SELECT band, count(DISTINCT image_prefix) AS n_patches, count(*) AS n_pixels,
       avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM cube_values JOIN listed USING (image_prefix) WHERE train = 1 GROUP BY band
