-- uses: lines
SELECT dataset, patch AS image_prefix, list_sort(list(DISTINCT set_name)) AS set_names,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM lines WHERE usable GROUP BY dataset, patch HAVING count(DISTINCT set_name) > 1
