SELECT ano, mes, cod, codfil, tipo, qcom,
       CASE WHEN min(qcom) OVER segment < max(qcom) OVER segment
            THEN (qcom - avg(qcom) OVER segment) / stddev_pop(qcom) OVER segment ELSE 0 END AS z
FROM branch_sales
WHERE tipo IS NOT NULL AND isfinite(qcom)
WINDOW segment AS (PARTITION BY tipo)
