-- uses: record_versions, finished, good, curves
WITH scores AS (
    SELECT name, try_cast(unnest(json_extract(document, '$.y_pred_probs_valid[*]'))::VARCHAR AS DOUBLE) AS v FROM good
), bins AS (
    SELECT name, list(CASE WHEN high = low THEN 5 ELSE least(9, floor((v - low) / ((high - low) / 10))) END) AS bins
    FROM scores JOIN (SELECT name, min(v) AS low, max(v) AS high FROM scores GROUP BY name) USING (name)
    WHERE v IS NOT NULL GROUP BY name
), histories AS (
    SELECT name, map(list(metric), list(curve)) AS history FROM curves WHERE is_latest GROUP BY name
)
SELECT rank_no::INT AS rank_no, name AS experiment_name, accuracy_valid,
       history['accuracy'] AS accuracy, history['val_accuracy'] AS val_accuracy,
       history['loss'] AS loss, history['val_loss'] AS val_loss,
       list_transform(range(10), lambda bin: coalesce(len(list_filter(bins, lambda own: own = bin)), 0)) AS score_counts
FROM good LEFT JOIN bins USING (name) LEFT JOIN histories USING (name) WHERE rank_no <= 2
