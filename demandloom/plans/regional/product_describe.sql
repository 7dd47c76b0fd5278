-- uses: dated_sales
WITH described AS (
    SELECT cod, count(qcom) AS n, avg(qcom) AS mean_qty, stddev_samp(qcom) AS std_qty,
           min(qcom) AS min_qty, quantile_cont(qcom, 0.25) AS q1, median(qcom) AS median_qty,
           quantile_cont(qcom, 0.75) AS q3, max(qcom) AS max_qty
    FROM dated_sales
    WHERE cod IS NOT NULL
    GROUP BY cod
)
SELECT *, row_number() OVER most_first <= 5 AS most_sold,
       row_number() OVER most_first > count(*) OVER () - 5 AS least_sold
FROM described
WINDOW most_first AS (ORDER BY n DESC, mean_qty DESC NULLS LAST, cod)
