-- uses: family_product_months, indicator_interpolation
WITH complete AS (
    SELECT periodo FROM indicator_interpolation GROUP BY periodo HAVING count(indicator_value) = 20
), grid AS (
    SELECT familia, unnest((SELECT list(periodo) FROM complete)) AS periodo
    FROM (SELECT DISTINCT familia FROM family_product_months)
), sold AS (
    SELECT familia, periodo, sum(qty) AS qty FROM family_product_months GROUP BY ALL
)
SELECT familia, periodo, coalesce(qty, 0) AS qty, indicator, indicator_value
FROM grid LEFT JOIN sold USING (familia, periodo) JOIN indicator_interpolation USING (periodo)
