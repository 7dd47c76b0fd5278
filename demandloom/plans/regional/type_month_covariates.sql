-- uses: regional_enrichment
WITH sales AS (
    FROM regional_enrichment WHERE tipo IS NOT NULL AND periodo IS NOT NULL
), towns AS (
    SELECT tipo, periodo, count(cod_ibge) AS n_towns, coalesce(sum(vl_custeio), 0) AS vl_custeio,
           coalesce(sum(area_custeio), 0) AS area_custeio, avg(COLUMNS('^preco_'))
    FROM (SELECT DISTINCT tipo, periodo, cod_ibge, COLUMNS('_custeio$|^preco_') FROM sales)
    GROUP BY tipo, periodo
)
FROM (SELECT tipo, periodo, coalesce(sum(qcom), 0) AS qty FROM sales GROUP BY ALL)
JOIN towns USING (tipo, periodo)
