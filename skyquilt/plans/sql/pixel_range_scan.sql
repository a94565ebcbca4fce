SELECT image_prefix,
       NOT coalesce(height > 0 AND width > 0 AND len(pixels) = height::HUGEINT * width * 3, false) AS bad_shape,
       coalesce(len(pixels) - list_count(pixels), 0)::INT AS n_null,
       coalesce(len(list_filter(pixels, lambda v: v < 0 OR v > 65535)), 0)::INT AS n_outside,
       list_min(pixels) AS min_value, list_max(pixels) AS max_value, list_avg(pixels) AS mean
FROM patch_cubes WHERE bad_shape OR n_null > 0 OR n_outside > 0
