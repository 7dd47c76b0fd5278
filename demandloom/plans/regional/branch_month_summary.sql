-- uses: regional_enrichment
SELECT codfil, periodo, coalesce(sum(qcom), 0) AS qty, avg(COLUMNS('_custeio$|^preco_'))
FROM regional_enrichment
WHERE codfil IS NOT NULL AND periodo IS NOT NULL
GROUP BY codfil, periodo
