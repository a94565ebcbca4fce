-- uses: record_versions, curves
WITH epochs AS (
    SELECT *, unnest(['best', 'previous']) AS stop_rule
    FROM (
        SELECT name, generate_subscripts(curve, 1)::INT AS epoch, unnest(curve) AS v
        FROM curves WHERE is_latest AND metric = 'val_accuracy'
    ) WHERE v IS NOT NULL
), judged AS (
    SELECT *, CASE stop_rule
                  WHEN 'best'
                  THEN coalesce(v > max(v) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
                  ELSE v > lag(v) OVER run
              END AS improves
    FROM epochs WINDOW run AS (PARTITION BY name, stop_rule ORDER BY epoch)
), saving AS (
    SELECT *, max(epoch) FILTER (improves) OVER run AS saved, arg_max(v, epoch) FILTER (improves) OVER run AS saved_v
    FROM judged WINDOW run AS (PARTITION BY name, stop_rule ORDER BY epoch)
), waiting AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY name, stop_rule, saved ORDER BY epoch) AS stale
    FROM saving
)
SELECT name AS experiment_name, stop_rule, patience, CASE WHEN stale = patience THEN epoch END AS stop_epoch,
       saved AS saved_epoch, saved_v AS saved_accuracy
FROM (SELECT *, unnest([6, 15, 20]) AS patience FROM waiting)
QUALIFY row_number() OVER (PARTITION BY name, stop_rule, patience ORDER BY stop_epoch NULLS LAST, epoch DESC) = 1
