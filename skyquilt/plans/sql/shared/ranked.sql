-- Each used prediction with the counts of the rows of its group that score at least as high.
SELECT *, count(*) OVER at_least AS n_predicted, (sum(y_actual) OVER at_least)::BIGINT AS n_true,
       n_true / n_predicted AS precision_score,
       n_true / nullif(sum(y_actual) OVER (PARTITION BY experiment_name, set_name), 0) AS recall_score
FROM used WINDOW at_least AS (PARTITION BY experiment_name, set_name ORDER BY y_prob DESC)
