-- uses: product_month_sales
SELECT familia, codigo, periodo, qty
FROM product_month_sales JOIN product_families USING (codigo)
WHERE familia IS NOT NULL
