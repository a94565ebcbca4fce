-- uses: sound_cubes, cube_values, dense_weights, dense_outputs, listed
SELECT image_prefix, coalesce(cloud, 0) AS y_actual, y_prob, (y_prob >= 0.5)::INT AS y_pred
FROM dense_outputs LEFT JOIN listed USING (image_prefix) WHERE model_name = 'cloud_linear'
