WITH scored AS (
    SELECT * FROM predictions WHERE y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)
), axes AS (
    SELECT experiment_name, set_name, CASE WHEN min(y_prob) = max(y_prob) THEN 0.5 ELSE 0 END AS margin,
           min(y_prob) - margin AS low, (max(y_prob) + margin - low) / 10 AS bin_width
    FROM scored GROUP BY experiment_name, set_name
)
SELECT experiment_name, set_name, bin_no, low + bin_no * bin_width AS bin_start, bin_width,
       count(*) FILTER (least(9, floor((y_prob - low) / bin_width)) = bin_no) AS n_rows
FROM scored JOIN (SELECT *, unnest(range(10))::INT AS bin_no FROM axes) USING (experiment_name, set_name)
GROUP BY experiment_name, set_name, bin_no, low, bin_width
