SELECT codigo, make_date(ano, mes, 1) AS periodo, count(*) AS n_rows,
       sum(CASE WHEN isfinite(venda) THEN venda ELSE 0 END) AS net_qty, abs(net_qty) AS qty
FROM product_sales
WHERE codigo IS NOT NULL AND ano BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12
GROUP BY codigo, ano, mes
