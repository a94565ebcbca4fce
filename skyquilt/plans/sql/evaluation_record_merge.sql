-- uses: used, record_versions
WITH fresh AS (
    SELECT experiment_name, avg((y_pred = y_actual)::INT) AS accuracy,
           2 * sum(y_pred * y_actual) / greatest(sum(y_pred + y_actual), 1) AS f1,
           printf('{"data": [[%d, %d], [%d, %d]], "shape": [2, 2], "dtype": "int64"}',
                  count(*) FILTER (y_actual = 0 AND y_pred = 0), count(*) FILTER (y_actual = 0 AND y_pred = 1),
                  count(*) FILTER (y_actual = 1 AND y_pred = 0),
                  count(*) FILTER (y_actual = 1 AND y_pred = 1)) AS matrix
    FROM used WHERE set_name = 'VALIDATION' GROUP BY experiment_name
), stored AS (
    SELECT name AS experiment_name, document FROM record_versions WHERE is_latest AND document IS NOT NULL
)
SELECT experiment_name,
       CASE WHEN matrix IS NULL THEN 'kept' WHEN document IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       CASE WHEN json_type(document, '$.optimizer') = 'VARCHAR' THEN document ->> 'optimizer' END AS optimizer,
       coalesce(accuracy, try_cast((document -> '$.accuracy_valid')::VARCHAR AS DOUBLE)) AS accuracy_valid,
       coalesce(f1, try_cast((document -> '$.f1_score_valid')::VARCHAR AS DOUBLE)) AS f1_score_valid,
       coalesce(matrix, CASE WHEN json_type(document, '$.confusion_matrix') = 'VARCHAR'
                             THEN document ->> 'confusion_matrix' END) AS confusion_matrix
FROM fresh FULL JOIN stored USING (experiment_name)
