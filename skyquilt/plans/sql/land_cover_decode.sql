-- uses: sound_cubes, cube_values, dense_weights, dense_outputs
SELECT image_prefix, coalesce(string_agg(class_name, ' ' ORDER BY output) FILTER (y_prob > 0.5), '')
    AS predicted_labels,
       (count(*) FILTER (y_prob > 0.5))::INT AS n_labels
FROM dense_outputs
JOIN (SELECT class_name, row_number() OVER (ORDER BY class_name) - 1 AS output FROM land_classes) USING (output)
WHERE model_name = 'land_cover' GROUP BY image_prefix
