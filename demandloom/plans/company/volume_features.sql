-- uses: product_month_sales, dated_sales
WITH volumes AS (
    SELECT entity, entity_key, coalesce(avg(y), 0) AS y_mean, coalesce(stddev_samp(y), 0) AS y_std,
           count(y) AS y_count
    FROM (
        SELECT 'codigo' AS entity, codigo::VARCHAR AS entity_key, qty AS y FROM product_month_sales
        UNION ALL SELECT 'cod', cod, qcom FROM dated_sales
        UNION ALL SELECT 'xfantemit', xfantemit, qcom FROM dated_sales
    )
    WHERE entity_key IS NOT NULL
    GROUP BY entity, entity_key
)
SELECT *,
       coalesce((y_mean - avg(y_mean) OVER e) / nullif(stddev_pop(y_mean) OVER e, 0), 0) AS z_mean,
       coalesce((y_std - avg(y_std) OVER e) / nullif(stddev_pop(y_std) OVER e, 0), 0) AS z_std,
       coalesce((y_count - avg(y_count) OVER e) / nullif(stddev_pop(y_count) OVER e, 0), 0)
           AS z_count
FROM volumes
WINDOW e AS (PARTITION BY entity)
