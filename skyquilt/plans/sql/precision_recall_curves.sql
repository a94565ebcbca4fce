-- uses: used, ranked
SELECT DISTINCT experiment_name, set_name, y_prob AS threshold, n_predicted, n_true, precision_score, recall_score
FROM ranked
