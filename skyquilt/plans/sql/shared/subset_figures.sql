SELECT subset_name, band, unnest(['mean', 'std', 'min', 'max']) AS stat,
       unnest([mean, std, min_value, max_value]) AS stat_value
FROM subset_statistics
