-- Predictions with a known truth and a score that is a probability.
SELECT *, (y_prob >= 0.5)::INT AS y_pred, least(greatest(y_prob, 1e-7), 1 - 1e-7) AS clipped,
       -ln(CASE WHEN y_actual = 1 THEN clipped ELSE 1 - clipped END) AS loss
FROM predictions WHERE y_actual IN (0, 1) AND y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)
