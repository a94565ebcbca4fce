-- Each distinct version of a JSON file. Labels are null unless valid, and the key unless the path is a patch's.
SELECT file_path, modified_at, body, document,
       CASE WHEN file_path = folder || '/' || folder || '_labels_metadata.json' THEN folder END AS image_prefix,
       CASE WHEN json_type(document, '$.labels') = 'ARRAY'
             AND len(list_filter(json_type(document, '$.labels[*]'), lambda kind: kind <> 'VARCHAR')) = 0
            THEN json_extract_string(document, '$.labels[*]') END AS labels,
       modified_at = max(modified_at) OVER (PARTITION BY file_path) AS is_latest
FROM (
    SELECT DISTINCT *, split_part(file_path, '/', 1) AS folder, CASE WHEN json_valid(body) THEN body END AS document
    FROM metadata_files
)
