-- uses: sound_cubes, cube_values
SELECT image_prefix, band, count(*)::INT AS n_pixels,
       avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM cube_values GROUP BY image_prefix, band
