-- uses: daily_sums, history_segments
WITH origins AS (
    SELECT unique_id, ds AS origin,
           avg(y) OVER (PARTITION BY unique_id ORDER BY ds ROWS 2 PRECEDING) AS y_pred
    FROM daily_sums
), per_series AS (
    SELECT unique_id, (ds - origin)::INT AS step, count(*) AS n, avg(abs(y - y_pred)) AS mae,
           sqrt(avg((y - y_pred) ** 2)) AS rmse
    FROM origins JOIN daily_sums USING (unique_id)
    WHERE step BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT segment, step, count(*) AS n_series, sum(n)::BIGINT AS n_scored,
       sum(n * mae) / sum(n) AS mae, sum(n * rmse) / sum(n) AS weighted_rmse
FROM per_series JOIN history_segments USING (unique_id)
GROUP BY segment, step
