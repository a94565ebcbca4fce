-- uses: record_versions, curves
SELECT name AS experiment_name, metric, generate_subscripts(curve, 1)::INT AS epoch, unnest(curve) AS metric_value
FROM curves WHERE is_latest
