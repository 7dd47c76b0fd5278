-- uses: product_month_sales, monthly_indicators
SELECT codigo, periodo, qty AS venda, monthly_indicators.* EXCLUDE (periodo)
FROM product_month_sales LEFT JOIN monthly_indicators USING (periodo)
