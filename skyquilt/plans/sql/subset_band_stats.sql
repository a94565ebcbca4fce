-- uses: sound_cubes, cube_values, lines, subset_statistics
SELECT * FROM subset_statistics
