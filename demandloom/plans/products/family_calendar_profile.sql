-- uses: family_product_months
SELECT familia, grain, period_no, count(*) AS n, sum(qty) AS total_qty, avg(qty) AS mean_qty
FROM (
    SELECT familia, 'month' AS grain, month(periodo)::INT AS period_no, qty
    FROM family_product_months
    UNION ALL
    SELECT familia, 'year', year(periodo)::INT, qty FROM family_product_months
)
GROUP BY ALL
