-- uses: record_versions, curves
SELECT name AS experiment_name, metric, count(*)::INT AS n_sessions, sum(len(curve))::INT AS n_epochs,
       flatten(list(curve ORDER BY modified_at)) AS metric_values
FROM curves WHERE len(curve) > 0 GROUP BY name, metric
