WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, set_name ORDER BY line_no) AS place,
           count(*) OVER (PARTITION BY dataset, set_name) AS size
    FROM split_rows WHERE set_name IN ('TRAIN', 'VALIDATION', 'TEST')
)
SELECT dataset, set_name, (row_number() OVER (PARTITION BY dataset, set_name ORDER BY half, line_no))::INT AS ordinal,
       line_no, image_uri, class_label
FROM (SELECT *, 1 AS half FROM numbered WHERE place <= 50 UNION ALL SELECT *, 2 FROM numbered WHERE place > size - 50)
