-- One row per value of each sound cube.
SELECT image_prefix, place, ['02', '03', '04'][place % 3 + 1] AS band, v
FROM (SELECT image_prefix, unnest(range(len(pixels))) AS place, unnest(pixels) AS v FROM sound_cubes)
