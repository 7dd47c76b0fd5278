-- uses: daily_sums
SELECT *, lag(y, 1) OVER days AS lag_1, lag(y, 3) OVER days AS lag_3, lag(y, 7) OVER days AS lag_7,
       lag(y, 14) OVER days AS lag_14,
       avg(y) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean,
       CASE WHEN row_number() OVER days > 5
            THEN avg(y) OVER (days ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) END AS lagged_mean_3,
       CASE WHEN row_number() OVER days > 13
            THEN avg(y) OVER (days ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) END AS lagged_mean_7,
       CASE WHEN row_number() OVER days > 27
            THEN avg(y) OVER (days ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) END
           AS lagged_mean_14,
       (isodow(ds) - 1)::INT AS day_of_week, (isodow(ds) > 5)::INT AS is_weekend,
       dayofyear(ds)::INT AS day_of_year, day(ds)::INT AS day_of_month, month(ds)::INT AS month_no
FROM daily_sums
WINDOW days AS (PARTITION BY unique_id ORDER BY ds)
