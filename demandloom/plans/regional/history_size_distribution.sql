WITH sizes AS (
    SELECT 'cod' AS entity, count(*) AS group_size FROM branch_sales
    WHERE cod IS NOT NULL GROUP BY cod
    UNION ALL
    SELECT 'codfil', count(*) FROM branch_sales WHERE codfil IS NOT NULL GROUP BY codfil
    UNION ALL
    SELECT 'cod_mes', count(*) FROM branch_sales
    WHERE cod IS NOT NULL AND mes BETWEEN 1 AND 12 GROUP BY cod, mes
)
SELECT DISTINCT entity, group_size, count(*) OVER (PARTITION BY entity, group_size) AS n_groups,
       100 * count(*) OVER (whole ORDER BY group_size) / count(*) OVER whole AS cumulative_pct,
       cumulative_pct < 80 AS below_80, avg(group_size) OVER whole AS mean_size,
       median(group_size) OVER whole AS median_size
FROM sizes
WINDOW whole AS (PARTITION BY entity)
