-- uses: dense_weights, answers
SELECT request_id, success, is_cloud_probability FROM answers
