-- uses: used
SELECT experiment_name, set_name, actual AS y_actual, predicted AS y_pred, cell_no,
       count(*) FILTER (truth = actual AND guess = predicted) AS n_rows,
       n_rows / nullif(count(*) FILTER (truth = actual), 0) AS row_share,
       avg((truth = guess)::INT) AS accuracy, avg((truth <> guess)::INT) AS misclass
FROM (
    SELECT experiment_name, set_name, y_actual AS truth, y_pred AS guess,
           unnest([1, 1, 0, 0]) AS actual, unnest([1, 0, 1, 0]) AS predicted, unnest([1, 2, 3, 4]) AS cell_no
    FROM used
)
GROUP BY experiment_name, set_name, actual, predicted, cell_no
