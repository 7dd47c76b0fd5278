-- uses: product_month_sales
WITH grid AS (
    SELECT codigo,
           unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
    FROM product_month_sales
    GROUP BY codigo
)
SELECT codigo, periodo, coalesce(qty, 0) AS qty
FROM grid LEFT JOIN product_month_sales USING (codigo, periodo)
