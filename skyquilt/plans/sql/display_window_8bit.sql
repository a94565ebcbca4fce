-- uses: sound_cubes
SELECT image_prefix, list_transform(pixels, lambda v: (least(greatest(v, 100), 4000) - 100) * 256 // 3901) AS mapped
FROM sound_cubes
