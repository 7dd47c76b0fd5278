-- uses: holdout_split
WITH models(place, model) AS (
    VALUES (1, 'moving_average'), (2, 'last_value'), (3, 'history_mean')
), origins AS (
    SELECT unique_id, max(ds) AS origin, unnest([1, 2, 3]) AS place,
           unnest([list_avg(list(y ORDER BY ds DESC)[:3]), arg_max(y, ds), avg(y)]) AS y_pred
    FROM holdout_split
    WHERE NOT is_test
    GROUP BY unique_id
), per_series AS (
    SELECT place, unique_id, count(*) AS n, avg(abs(y - y_pred)) AS mae,
           avg(abs(y - y_pred) / greatest(abs(y), 2 ** -52)) AS mape,
           sqrt(avg((y - y_pred) ** 2)) AS rmse
    FROM origins JOIN holdout_split USING (unique_id)
    WHERE is_test AND ds <= origin + 7
    GROUP BY ALL
), scores AS (
    SELECT place, model, count(n) AS n_series, coalesce(sum(n), 0)::BIGINT AS n_scored,
           sum(n * mae) / sum(n) AS mae, sum(n * mape) / sum(n) AS mape,
           sum(n * rmse) / sum(n) AS weighted_rmse
    FROM models LEFT JOIN per_series USING (place)
    GROUP BY place, model
)
SELECT * EXCLUDE (place), row_number() OVER (ORDER BY mape NULLS LAST, place) = 1 AS is_best
FROM scores
