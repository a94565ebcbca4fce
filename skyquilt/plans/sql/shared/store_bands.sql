-- The mean and population std of each band in the whole store.
SELECT band, avg(v) AS mean, stddev_pop(v) AS std FROM cube_values GROUP BY band
