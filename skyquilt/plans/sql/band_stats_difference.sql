-- uses: sound_cubes, cube_values, lines, subset_statistics, subset_figures
SELECT CASE side.subset_name WHEN 'all_cloud' THEN 'cloud_large' ELSE 'all' END AS comparison, band, stat,
       side.stat_value, base.stat_value AS base_value,
       (side.stat_value - base.stat_value) / nullif(base.stat_value, 0) * 100 AS pct_difference
FROM subset_figures AS side JOIN subset_figures AS base USING (band, stat)
WHERE (side.subset_name = 'all_cloud' AND base.subset_name = 'cloud_small')
   OR (side.subset_name = 'all' AND base.subset_name = 'no_cloud_small')
