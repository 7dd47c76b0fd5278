-- uses: dated_sales
WITH texts AS (
    SELECT ano::VARCHAR AS ano, mes::VARCHAR AS mes, xmun, cod, xprod, codfil, xfantemit, tipo,
           CASE WHEN qcom = 0 THEN '0' WHEN NOT isnan(qcom) THEN qcom::VARCHAR END AS qcom,
           CASE WHEN ano BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12
                THEN concat(ano, '-', mes) END AS periodo
    FROM branch_sales
)
SELECT column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(DISTINCT x) + least(n_missing, 1) AS n_distinct,
       (SELECT min(periodo) FROM dated_sales) AS first_month,
       (SELECT max(periodo) FROM dated_sales) AS last_month
FROM texts UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
