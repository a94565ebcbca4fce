-- uses: sound_cubes, cube_values, listed
SELECT CASE WHEN cloud = 1 THEN 'has_cloud' ELSE 'no_cloud' END AS cloud_class, band,
       count(*) AS n_pixels, min(v) AS min_value,
       quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS q2, quantile_disc(v, 0.75) AS q3, max(v) AS max_value
FROM cube_values LEFT JOIN listed USING (image_prefix) GROUP BY 1, 2
