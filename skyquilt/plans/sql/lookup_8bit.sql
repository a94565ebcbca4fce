-- uses: sound_cubes
SELECT image_prefix, low AS lower_bound, high AS upper_bound,
       CASE WHEN low < high THEN list_transform(
           pixels, lambda v: CASE WHEN v = high THEN 255 ELSE (v - low) * 255 // greatest(high - low - 1, 1) END
       ) END AS mapped
FROM (SELECT *, list_min(pixels) AS low, list_max(pixels) AS high FROM sound_cubes)
