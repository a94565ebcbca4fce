-- The output probabilities of the one-layer models for every sound 16x16 cube.
SELECT model_name, image_prefix, output, 1 / (1 + exp(-(sum((v - mean) / std * weight) + any_value(bias)))) AS y_prob
FROM cube_values JOIN dense_weights USING (place)
WHERE image_prefix IN (SELECT image_prefix FROM sound_cubes WHERE height = 16 AND width = 16)
GROUP BY model_name, image_prefix, output
