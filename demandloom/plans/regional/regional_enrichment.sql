-- uses: dated_sales, resolve_towns, monthly_credit, state_month_prices
SELECT ano, mes, xmun, cod, xprod, codfil, xfantemit, tipo, qcom,
       nome_correto, cod_ibge, nome_oficial, uf_oficial,
       periodo, strftime(periodo, '%d/%m/%Y') AS data_texto, vl_custeio, area_custeio,
       preco_feijao, preco_laranja, preco_trigo, preco_soja, preco_milho
FROM dated_sales
LEFT JOIN resolve_towns USING (xmun)
LEFT JOIN monthly_credit USING (cod_ibge, periodo)
LEFT JOIN (SELECT *, uf AS uf_oficial FROM state_month_prices) USING (uf_oficial, periodo)
