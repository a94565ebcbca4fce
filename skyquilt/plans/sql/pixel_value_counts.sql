-- uses: sound_cubes, cube_values, listed
SELECT CASE WHEN cloud = 1 THEN 'has_cloud' ELSE 'no_cloud' END AS cloud_class, band, v AS value, count(*) AS n_pixels
FROM cube_values LEFT JOIN listed USING (image_prefix) GROUP BY 1, 2, 3
