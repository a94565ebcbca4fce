-- uses: record_versions, curves
SELECT name AS experiment_name, list_position(curve, list_max(curve)) - 1 AS best_index,
       list_max(curve) AS best_accuracy,
       CASE WHEN recorded IS NOT NULL
            THEN list_filter(range(len(curve)), lambda place: curve[place + 1] >= recorded)::INT[] END
                AS reaching_indexes
FROM (SELECT *, try_cast((document -> '$.accuracy_valid')::VARCHAR AS DOUBLE) AS recorded FROM curves)
WHERE is_latest AND metric = 'val_accuracy' AND list_count(curve) > 0
