-- uses: sound_cubes
SELECT image_prefix, [height, width, 3] AS shape, 'uint16' AS dtype, pixels FROM sound_cubes
