-- uses: product_series
WITH moments AS (
    SELECT codigo, count(*) AS n, avg(qty) AS mean,
           CASE WHEN min(qty) < max(qty) THEN var_pop(qty) * count(*) END AS squares
    FROM product_series
    GROUP BY codigo
), lags AS (
    SELECT codigo, n, date_diff('month', earlier.periodo, later.periodo)::INT AS lag_months,
           sum((later.qty - mean) * (earlier.qty - mean) / squares) AS r
    FROM product_series AS later
    JOIN product_series AS earlier USING (codigo)
    JOIN moments USING (codigo)
    WHERE lag_months BETWEEN 1 AND 20
    GROUP BY ALL
)
SELECT codigo, lag_months, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS acf,
       1.959964 * sqrt((1 + 2 * (sum(r * r) OVER so_far - r * r)) / n) AS band,
       coalesce(abs(r) > band, false) AS significant
FROM lags
WINDOW so_far AS (PARTITION BY codigo ORDER BY lag_months)
