-- uses: sound_cubes, cube_values, lines, subset_statistics, subset_figures
SELECT * FROM subset_figures
