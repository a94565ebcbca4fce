-- Each array in the history of each version, with null for the elements that are no numbers.
SELECT name, modified_at, is_latest, document, metric,
       list_transform(json_extract(member, '$[*]'), lambda item: try_cast(item::VARCHAR AS DOUBLE)) AS curve
FROM (
    SELECT *, unnest(json_keys(document, '$.history')) AS metric,
           unnest(json_extract(document, '$.history.*')) AS member
    FROM record_versions
) WHERE json_type(member) = 'ARRAY'
