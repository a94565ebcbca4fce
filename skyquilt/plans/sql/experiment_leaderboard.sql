-- uses: record_versions, finished, good
SELECT name AS experiment_name, rank_no, optimizer, learning_rate, elapsed_train_time, n_epochs,
       accuracy_train, accuracy_valid
FROM good
