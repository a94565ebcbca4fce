-- The latest records that have all 28 keys, with their scalars typed.
SELECT file_path, name, document,
       document ->> 'data' AS data, document ->> 'data_prep' AS data_prep,
       document ->> 'experiment_name' AS experiment_name,
       try_strptime(document ->> 'experiment_start_time', ['%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%SZ'])
           AS experiment_start_time,
       document ->> 'model' AS model,
       try_cast(document ->> 'random_state' AS INT) AS random_state,
       try_cast(document ->> 'epoch_with_best_model' AS INT) AS epoch_with_best_model,
       try_cast(document ->> 'epochs_trained' AS INT) AS epochs_trained,
       document ->> 'optimizer' AS optimizer,
       try_cast(document ->> 'n_epochs' AS INT) AS n_epochs,
       try_cast(document ->> 'early_stopping_patience' AS INT) AS early_stopping_patience,
       try_cast(document ->> 'learning_rate' AS DOUBLE) AS learning_rate,
       try_cast(document ->> 'elapsed_train_time' AS DOUBLE) AS elapsed_train_time,
       try_cast(document ->> 'accuracy_train' AS DOUBLE) AS accuracy_train,
       try_cast(document ->> 'f1_score_train' AS DOUBLE) AS f1_score_train,
       try_cast(document ->> 'train_loss' AS DOUBLE) AS train_loss,
       try_cast(document ->> 'loss' AS DOUBLE) AS loss,
       try_cast(document ->> 'accuracy_valid' AS DOUBLE) AS accuracy_valid,
       try_cast(document ->> 'f1_score_valid' AS DOUBLE) AS f1_score_valid
FROM record_versions
WHERE is_latest AND list_count(json_extract_string(document, [
    'data', 'data_prep', 'experiment_name', 'experiment_start_time', 'model', 'random_state',
    'epoch_with_best_model', 'epochs_trained', 'optimizer', 'n_epochs', 'early_stopping_patience', 'learning_rate',
    'elapsed_train_time', 'accuracy_train', 'f1_score_train', 'train_loss', 'loss', 'accuracy_valid',
    'f1_score_valid', 'history', 'confusion_matrix', 'precision_recall_curve', 'y_actual_train', 'y_pred_train',
    'y_pred_probs_train', 'y_actual_valid', 'y_pred_valid', 'y_pred_probs_valid'
])) = 28
