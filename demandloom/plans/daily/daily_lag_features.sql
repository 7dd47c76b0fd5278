-- uses: daily_sums
SELECT *, lag(y, 1) OVER days AS lag_1, lag(y, 2) OVER days AS lag_2, lag(y, 3) OVER days AS lag_3,
       lag(y, 7) OVER days AS lag_7,
       CASE WHEN row_number() OVER days >= 3 THEN avg(y) OVER (days ROWS 2 PRECEDING) END
           AS rolling_mean_3,
       CASE WHEN row_number() OVER days >= 7 THEN avg(y) OVER (days ROWS 6 PRECEDING) END
           AS rolling_mean_7,
       count(*) OVER () / count(*) OVER (PARTITION BY unique_id) AS sample_weight
FROM daily_sums
WINDOW days AS (PARTITION BY unique_id ORDER BY ds)
