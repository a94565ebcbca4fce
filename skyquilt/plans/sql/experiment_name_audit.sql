-- uses: record_versions
SELECT name AS experiment_name, parts.rate::DOUBLE AS name_rate, parts.optimizer AS name_optimizer,
       try_strptime(parts.day, '%Y_%m_%d')::DATE AS name_date,
       abs(try_cast(document ->> 'learning_rate' AS DOUBLE) - name_rate) <= 1e-8 AS rate_matches,
       CASE WHEN json_type(document, '$.optimizer') = 'VARCHAR' THEN (document ->> 'optimizer') = name_optimizer END
           AS optimizer_matches
FROM (
    SELECT *, regexp_extract(
        name, '_lr_(\d*\.?\d+(?:[eE][+-]?\d+)?)_optimizer_([A-Za-z]+)_(\d{4}_\d\d?_\d\d?)$',
        ['rate', 'optimizer', 'day']
    ) AS parts
    FROM record_versions WHERE is_latest
)
WHERE parts.rate <> ''
