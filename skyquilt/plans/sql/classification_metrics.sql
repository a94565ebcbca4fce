-- uses: used
SELECT experiment_name, set_name, count(*) AS n_rows, avg((y_pred = y_actual)::INT) AS accuracy,
       sum(y_pred * y_actual) / greatest(sum(y_pred), 1) AS precision_score,
       sum(y_pred * y_actual) / greatest(sum(y_actual), 1) AS recall_score,
       2 * sum(y_pred * y_actual) / greatest(sum(y_pred + y_actual), 1) AS f1_score,
       avg(loss) AS log_loss
FROM used GROUP BY experiment_name, set_name
