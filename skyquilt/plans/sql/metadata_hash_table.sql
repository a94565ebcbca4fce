-- uses: metadata_versions
SELECT file_path, string_split(file_path, '/')[-1][:-22] AS image_prefix, labels,
       CASE WHEN labels IS NOT NULL THEN sha256(coalesce(array_to_string(list_sort(labels), '-'), '')) END
           AS label_hash,
       CASE WHEN json_type(document, '$.acquired') = 'VARCHAR' THEN document ->> '$.acquired' END AS acquired
FROM metadata_versions
WHERE is_latest AND ends_with(file_path, '_labels_metadata.json')
  AND NOT starts_with(string_split(file_path, '/')[-1], '._')
