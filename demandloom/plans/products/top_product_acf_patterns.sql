-- uses: product_series, product_acf
WITH leaders AS (
    SELECT codigo, row_number() OVER (ORDER BY sum(qty) DESC, codigo)::INT AS rank_no,
           sum(qty) AS total_qty, count(*)::INT AS n_months
    FROM product_series
    GROUP BY codigo
    QUALIFY rank_no <= 10
), summaries AS (
    SELECT codigo, rank_no, total_qty, n_months,
           max(acf) FILTER (lag_months = 1) AS r1, max(acf) FILTER (lag_months = 2) AS r2,
           (count(*) FILTER (significant))::INT AS n_significant
    FROM leaders LEFT JOIN product_acf USING (codigo)
    GROUP BY ALL
)
SELECT codigo, rank_no, total_qty, n_months, round_even(r1, 3) AS acf1, round_even(r2, 3) AS acf2,
       n_significant,
       CASE WHEN n_significant = 0 THEN 'noise' WHEN r1 > 0.6 THEN 'persistent'
            WHEN r1 < -0.3 THEN 'alternating' WHEN n_significant > 4 THEN 'seasonal'
            ELSE 'moderate' END AS pattern
FROM summaries
