-- uses: product_month_sales
SELECT codigo, periodo, row_number() OVER (ORDER BY net_qty, periodo, codigo)::INT AS rank_no,
       net_qty
FROM product_month_sales
QUALIFY rank_no <= 5
