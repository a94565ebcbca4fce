-- uses: used, ranked
SELECT DISTINCT experiment_name, y_prob AS threshold,
       unnest(['precision', 'recall']) AS stat_name, unnest([precision_score, recall_score]) AS stat_value
FROM ranked WHERE set_name = 'TEST'
