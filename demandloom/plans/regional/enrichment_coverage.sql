-- uses: regional_enrichment
SELECT periodo, count(*) AS n_rows, count(cod_ibge) AS n_with_town,
       count(DISTINCT cod_ibge) AS n_towns, count(vl_custeio) AS n_with_credit,
       count(preco_feijao) AS n_with_feijao, count(preco_laranja) AS n_with_laranja,
       count(preco_trigo) AS n_with_trigo, count(preco_soja) AS n_with_soja,
       count(preco_milho) AS n_with_milho
FROM regional_enrichment
WHERE periodo IS NOT NULL
GROUP BY periodo
