-- uses: record_versions, finished, good
SELECT optimizer, count(*) AS n_experiments,
       min(learning_rate) AS min_learning_rate, max(learning_rate) AS max_learning_rate,
       min(accuracy_valid) AS min_accuracy_valid, max(accuracy_valid) AS max_accuracy_valid,
       first(learning_rate ORDER BY rank_no) AS best_learning_rate
FROM good GROUP BY optimizer
