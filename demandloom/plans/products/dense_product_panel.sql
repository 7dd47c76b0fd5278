-- uses: product_month_sales, sales_calendar
WITH grid AS (
    SELECT codigo, unnest((SELECT list(periodo) FROM sales_calendar)) AS periodo
    FROM (SELECT DISTINCT codigo FROM product_month_sales)
)
SELECT codigo, periodo, coalesce(qty, 0) AS qty, n_rows IS NOT NULL AS observed
FROM grid LEFT JOIN product_month_sales USING (codigo, periodo)
