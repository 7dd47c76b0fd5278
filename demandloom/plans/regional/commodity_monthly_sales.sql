-- uses: regional_enrichment
WITH sold AS (
    SELECT CASE WHEN xprod ILIKE '%soja%' THEN 'soja' WHEN xprod ILIKE '%milho%' THEN 'milho'
                WHEN xprod ILIKE '%feij%' THEN 'feijao' WHEN xprod ILIKE '%trigo%' THEN 'trigo'
                WHEN xprod ILIKE '%laranj%' OR xprod ILIKE '%suco%' THEN 'laranja' END AS commodity,
           periodo, sum(qcom) AS qty
    FROM regional_enrichment
    GROUP BY ALL
), grid AS (
    SELECT commodity,
           unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
    FROM sold
    WHERE commodity IS NOT NULL
    GROUP BY commodity
), prices AS (
    SELECT replace(name, 'preco_', '') AS commodity, periodo, avg(x) AS price
    FROM regional_enrichment UNPIVOT (x FOR name IN (COLUMNS('^preco_')))
    GROUP BY ALL
)
SELECT commodity, periodo, coalesce(qty, 0) AS qty, price
FROM grid LEFT JOIN sold USING (commodity, periodo) LEFT JOIN prices USING (commodity, periodo)
