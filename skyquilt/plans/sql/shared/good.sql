-- The finished experiments that trained long and well enough, ranked.
SELECT *, row_number() OVER (ORDER BY accuracy_valid DESC, name) AS rank_no
FROM finished WHERE n_epochs > 2 AND accuracy_valid > 0.77
