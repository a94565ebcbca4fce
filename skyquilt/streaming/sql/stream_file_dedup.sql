SELECT DISTINCT file_path, modified_at, octet_length(payload) AS size_bytes, sha256(payload) AS sha256 FROM band_files
