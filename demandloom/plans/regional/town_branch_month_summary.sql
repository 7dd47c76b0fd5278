-- uses: regional_enrichment
SELECT codfil, cod_ibge, periodo, coalesce(sum(qcom), 0) AS qty,
       any_value(COLUMNS('_custeio$|^preco_'))
FROM regional_enrichment
WHERE cod_ibge IS NOT NULL AND codfil IS NOT NULL AND periodo IS NOT NULL
GROUP BY codfil, cod_ibge, periodo
