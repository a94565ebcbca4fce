-- uses: sound_cubes, cube_values, listed
SELECT image_prefix, height, width, list((v - mean) / nullif(std, 0) ORDER BY place) AS normalized
FROM cube_values JOIN sound_cubes USING (image_prefix) JOIN (
    SELECT band, avg(v) AS mean, stddev_pop(v) AS std
    FROM cube_values JOIN listed USING (image_prefix) WHERE train = 1 GROUP BY band
) USING (band)
GROUP BY image_prefix, height, width
