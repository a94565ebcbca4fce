-- uses: record_versions, finished
SELECT * EXCLUDE (name, document) FROM finished
