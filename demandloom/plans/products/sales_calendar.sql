-- uses: product_month_sales
SELECT unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
FROM product_month_sales
