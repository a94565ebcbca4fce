-- uses: used, ranked
SELECT experiment_name, cut_pct, unnest(['precision', 'recall']) AS stat_name, y_prob AS threshold,
       100 * unnest([precision_score, recall_score]) AS stat_value
FROM (
    SELECT * FROM (SELECT *, unnest([18, 25]) AS cut_pct FROM ranked WHERE set_name = 'TEST')
    WHERE y_prob > cut_pct / 100
    QUALIFY row_number() OVER (PARTITION BY experiment_name, cut_pct ORDER BY y_prob) = 1
)
