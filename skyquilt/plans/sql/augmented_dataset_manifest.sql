-- uses: lines
SELECT image_prefix, suffix, set_name,
       'store://patch-images/augmented/' || image_prefix || suffix || '.png' AS image_uri, class_label
FROM (
    SELECT *, unnest(['', '_flip', '_rotate', '_flip_and_rotate']) AS suffix FROM lines
    WHERE line_no IN (SELECT min(line_no) FROM lines WHERE dataset = 'large' AND usable GROUP BY image_prefix)
)
WHERE suffix = '' OR set_name <> 'TEST'
