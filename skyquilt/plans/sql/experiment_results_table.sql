-- uses: used, ranked
SELECT *, row_number() OVER (ORDER BY accuracy_valid DESC NULLS LAST, experiment_name) AS rank_no
FROM (
    SELECT experiment_name,
           avg((y_pred = y_actual)::DOUBLE) FILTER (set_name = 'TRAIN') AS accuracy_train,
           avg((y_pred = y_actual)::DOUBLE) FILTER (set_name = 'VALIDATION') AS accuracy_valid,
           avg(loss) FILTER (set_name = 'VALIDATION') AS loss_valid,
           avg(precision_score) FILTER (set_name = 'VALIDATION' AND y_actual = 1) AS average_precision_score
    FROM ranked WHERE set_name IN ('TRAIN', 'VALIDATION') GROUP BY experiment_name
)
