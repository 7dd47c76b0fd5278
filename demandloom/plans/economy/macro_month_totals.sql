-- uses: product_month_sales, monthly_indicators
SELECT *
FROM (SELECT periodo, sum(qty) AS venda FROM product_month_sales GROUP BY periodo)
LEFT JOIN monthly_indicators USING (periodo)
