-- uses: sound_cubes, cube_values
SELECT image_prefix,
       list((whole + (2 * rest > span OR (2 * rest = span AND whole % 2 = 1))::INT) / 127.5e0 - 1 ORDER BY place)
           AS scaled
FROM (
    SELECT *, (v - low) * 255 // span AS whole, (v - low) * 255 % span AS rest
    FROM cube_values
    JOIN (SELECT image_prefix, min(v) AS low, greatest(max(v) - min(v), 1) AS span FROM cube_values GROUP BY 1)
        USING (image_prefix)
)
GROUP BY image_prefix
