-- Each request's answer. An image has the right shape if its text, every number taken out, has the right brackets.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN (body -> '$.image')::VARCHAR END AS image
    FROM classify_requests
), numbers AS (
    SELECT request_id, unnest(range(768)) AS place, unnest(regexp_extract_all(image, '-?\d[\d.eE+-]*'))::DOUBLE AS v
    FROM requests
    WHERE regexp_full_match(regexp_replace(image, '-?\d[\d.eE+-]*', '0', 'g'),
                            '\[(0,){767}0\]|\[(\[(\[0,0,0\],?){16}\],?){16}\]')
), scores AS (
    SELECT request_id, sum(((trunc(v) % 65536 + 65536) % 65536 - mean) / std * weight) + any_value(bias) AS z
    FROM numbers JOIN dense_weights USING (place) WHERE model_name = 'cloud_linear' GROUP BY request_id
)
SELECT request_id, received_at, z IS NOT NULL AS success, 1 / (1 + exp(-z)) AS is_cloud_probability
FROM requests LEFT JOIN scores USING (request_id)
