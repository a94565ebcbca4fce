-- uses: dense_weights, answers
SELECT * FROM answers
