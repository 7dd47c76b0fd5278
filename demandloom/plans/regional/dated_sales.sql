SELECT * REPLACE (CASE WHEN isfinite(qcom) THEN qcom END AS qcom),
       CASE WHEN ano BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12
            THEN make_date(ano, mes, 1) END AS periodo
FROM branch_sales
