WITH searches AS (
    SELECT file_path[10:-6] AS search_name,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.trials[*]') END AS trials
    FROM experiment_files WHERE starts_with(file_path, 'searches/') AND ends_with(file_path, '.json')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC) = 1
), flat AS (
    SELECT search_name, ordinal::INT AS ordinal,
           try_cast((trial -> '$.trial_num')::VARCHAR AS INT) AS trial_num,
           try_cast((trial -> '$.trial_state')::VARCHAR AS INT) AS trial_state,
           CASE WHEN json_type(trial, '$.result.status') = 'VARCHAR' THEN trial ->> '$.result.status' END AS status,
           CASE WHEN json_type(trial, '$.result.experiment_name') = 'VARCHAR'
                THEN trial ->> '$.result.experiment_name' END AS experiment_name,
           CASE WHEN json_type(trial, '$.result.optimizer') = 'VARCHAR'
                THEN trial ->> '$.result.optimizer' END AS optimizer,
           try_cast((trial -> '$.result.learning_rate')::VARCHAR AS DOUBLE) AS learning_rate,
           try_cast((trial -> '$.result.loss')::VARCHAR AS DOUBLE) AS loss,
           try_cast((trial -> '$.result.accuracy_valid')::VARCHAR AS DOUBLE) AS accuracy_valid
    FROM (SELECT search_name, generate_subscripts(trials, 1) AS ordinal, unnest(trials) AS trial FROM searches)
)
SELECT *, ordinal IS NOT DISTINCT FROM (
    SELECT first(ordinal ORDER BY loss, ordinal) FROM flat AS other
    WHERE other.search_name = flat.search_name AND status = 'ok' AND loss IS NOT NULL
) AS is_best
FROM flat
