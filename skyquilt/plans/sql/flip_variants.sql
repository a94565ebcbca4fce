-- uses: sound_cubes, cube_values
SELECT image_prefix, flip_mode,
       list(v ORDER BY CASE WHEN flip_mode = 'horizontal' THEN y ELSE -y END,
                       CASE WHEN flip_mode = 'vertical' THEN x ELSE -x END, band) AS pixels
FROM (
    SELECT image_prefix, v, band, place // 3 // width AS y, place // 3 % width AS x,
           unnest(['horizontal', 'vertical', 'both']) AS flip_mode
    FROM cube_values JOIN sound_cubes USING (image_prefix)
)
GROUP BY image_prefix, flip_mode
