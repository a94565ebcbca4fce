-- The lists on which each key stands.
SELECT image_prefix,
       bool_or(list_name = 'cloud_and_shadow')::INT AS cloud,
       bool_or(list_name = 'seasonal_snow')::INT AS snow,
       bool_or(list_name = 'train')::INT AS train
FROM key_lists GROUP BY image_prefix
