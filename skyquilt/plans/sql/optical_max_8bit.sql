-- uses: sound_cubes
SELECT image_prefix, optical_max, list_transform(pixels, lambda v: least(255, v * 255 // optical_max)) AS mapped
FROM (SELECT *, unnest([2000, 4095]) AS optical_max FROM sound_cubes)
