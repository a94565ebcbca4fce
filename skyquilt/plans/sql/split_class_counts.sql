SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY dataset, set_name) AS class_share
FROM (
    SELECT dataset, coalesce(set_name, '') AS set_name, coalesce(class_label, '') AS class_label, count(*) AS n_lines,
           count(*) FILTER (NOT regexp_matches(image_uri, 'flip|rotate')) AS n_originals
    FROM split_rows GROUP BY 1, 2, 3
)
