-- uses: holdout_split
SELECT unique_id, last_day + step AS ds, step, n_used, y_pred
FROM (
    SELECT unique_id, max(ds) AS last_day, unnest(range(1, 8))::INT AS step,
           count(*)::INT AS n_used, avg(y) AS y_pred
    FROM holdout_split
    WHERE from_end <= 3
    GROUP BY unique_id
)
