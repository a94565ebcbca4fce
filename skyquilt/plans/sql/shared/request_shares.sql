SELECT DISTINCT request_id, inference_time, processing_time, request_time,
       CASE WHEN isfinite(inference_time) AND isfinite(request_time) AND request_time > 0
            THEN inference_time / request_time * 100 END AS inference_pct_of_request,
       CASE WHEN isfinite(processing_time) AND isfinite(request_time) AND request_time > 0
            THEN processing_time / request_time * 100 END AS processing_pct_of_request
FROM request_timings
