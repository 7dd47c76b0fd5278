WITH sales AS (
    FROM branch_sales WHERE tipo IS NOT NULL AND ano BETWEEN 1900 AND 2100 AND isfinite(qcom)
), boxes AS (
    SELECT tipo, ano, count(*) AS n, quantile_cont(qcom, 0.25) AS q1, median(qcom) AS median_qty,
           quantile_cont(qcom, 0.75) AS q3
    FROM sales
    GROUP BY ALL
), fenced AS (
    SELECT *, qcom BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM sales JOIN boxes USING (tipo, ano)
)
SELECT tipo, ano, n, q1, median_qty, q3, min(qcom) FILTER (inside) AS whisker_low,
       max(qcom) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
