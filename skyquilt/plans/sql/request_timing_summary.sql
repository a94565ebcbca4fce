-- uses: request_shares
SELECT measure, count(v) AS n_requests, avg(v) AS mean, min(v) AS min_value, max(v) AS max_value
FROM (
    SELECT unnest(['request_time', 'inference_time', 'processing_time',
                   'inference_pct_of_request', 'processing_pct_of_request']) AS measure
) LEFT JOIN (
    SELECT * FROM (
        UNPIVOT (SELECT * FROM request_shares WHERE isfinite(request_time) AND request_time > 0)
        ON COLUMNS(* EXCLUDE request_id) INTO NAME measure VALUE v
    ) WHERE isfinite(v)
) USING (measure)
GROUP BY measure
