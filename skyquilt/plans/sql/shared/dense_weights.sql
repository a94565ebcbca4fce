-- One row per weight of the one-layer models.
SELECT model_name, slot // len(biases) AS place, slot % len(biases) AS output, weight, biases[output + 1] AS bias,
       band_means[place % 3 + 1] AS mean, band_stds[place % 3 + 1] AS std
FROM (
    SELECT model_name, band_means, band_stds, layers[1].bias AS biases,
           unnest(range(len(layers[1].weights))) AS slot, unnest(layers[1].weights) AS weight
    FROM saved_models WHERE len(layers) = 1
)
