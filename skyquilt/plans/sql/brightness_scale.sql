-- uses: sound_cubes, cube_values, store_bands
SELECT image_prefix,
       list(coalesce((trunc(v / nullif(mean + 0.7 * std, 0) * 255) + 128) % 256 - 128, 0)::INT ORDER BY place)
           AS preview,
       list(coalesce((trunc(v / nullif(mean + 0.75 * std, 0) * 256) + 128) % 256 - 128, 0)::INT ORDER BY place)
           AS cloud_preview
FROM cube_values JOIN store_bands USING (band) GROUP BY image_prefix
