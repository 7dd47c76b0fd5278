-- uses: dated_sales
WITH sold AS (
    SELECT codfil, periodo, count(*) AS n_rows, sum(qcom) AS qty
    FROM dated_sales
    WHERE codfil IS NOT NULL AND periodo IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT codfil,
           unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
    FROM sold
    GROUP BY codfil
)
SELECT codfil, periodo, last_day(periodo) AS month_end, coalesce(n_rows, 0) AS n_rows,
       coalesce(qty, 0) AS qty
FROM grid LEFT JOIN sold USING (codfil, periodo)
