-- uses: credit_records, kept_pages
SELECT cod_ibge, make_date(ano_emissao, mes_emissao, 1) AS periodo, count(*) AS n_records,
       coalesce(sum(vl_custeio), 0) AS vl_custeio, coalesce(sum(area_custeio), 0) AS area_custeio
FROM credit_records
WHERE response_id IN (SELECT response_id FROM kept_pages) AND cod_ibge IS NOT NULL
  AND ano_emissao BETWEEN 1900 AND 2100 AND mes_emissao BETWEEN 1 AND 12
GROUP BY cod_ibge, ano_emissao, mes_emissao
