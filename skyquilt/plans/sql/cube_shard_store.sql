-- uses: sound_cubes
SELECT shard_no, 'imgs_' || min(image_prefix) AS shard_name, max(image_prefix) AS last_prefix,
       count(*) AS n_patches, sum(list_sum(pixels))::BIGINT AS pixel_sum
FROM (
    SELECT *, ((row_number() OVER (ORDER BY image_prefix) - 1) // (count(*) OVER () // 20 + 1))::INT AS shard_no
    FROM sound_cubes
)
GROUP BY shard_no
