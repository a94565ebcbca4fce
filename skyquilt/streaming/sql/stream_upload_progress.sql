SELECT *, (sum(n_files) OVER (ORDER BY minute_start))::BIGINT AS total_files,
       (total_files - 1) // 1000 AS checkpoints_passed
FROM (
    SELECT date_trunc('minute', modified_at) AS minute_start, count(*) AS n_files,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
    FROM (SELECT DISTINCT * FROM band_files) GROUP BY 1
)
