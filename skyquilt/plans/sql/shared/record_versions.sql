-- Each distinct version of an experiment's record. The document is null unless the body is a JSON object.
SELECT file_path, modified_at, file_path[8:-15] AS name,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document,
       modified_at = max(modified_at) OVER (PARTITION BY file_path) AS is_latest
FROM (SELECT DISTINCT * FROM experiment_files)
WHERE starts_with(file_path, 'models/') AND ends_with(file_path, '_metadata.json')
