-- Manifest lines with their image's key, and the patch from which that image was made.
SELECT *, replace(string_split(image_uri, '/')[-1], '.png', '') AS image_prefix,
       regexp_replace(image_prefix, '(_flip_and_rotate|_flip|_rotate)$', '') AS patch,
       coalesce(image_uri IS NOT NULL AND set_name IN ('TRAIN', 'VALIDATION', 'TEST'), false) AS usable
FROM split_rows
