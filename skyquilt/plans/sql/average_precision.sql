-- uses: used, ranked
SELECT experiment_name, set_name, sum(y_actual)::BIGINT AS n_positives, count(DISTINCT y_prob) AS n_thresholds,
       avg(precision_score) FILTER (y_actual = 1) AS average_precision_score
FROM ranked GROUP BY experiment_name, set_name
