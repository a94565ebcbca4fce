SELECT * FROM band_files QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC) = 1
