-- uses: product_series, product_acf
WITH lengths AS (
    SELECT codigo, count(*)::INT AS n_months FROM product_series GROUP BY codigo
), statistics AS (
    SELECT lengths.codigo, n_months,
           n_months * (n_months + 2) * sum(acf * acf / (n_months - lag_months)) AS q_stat
    FROM lengths
    LEFT JOIN product_acf
        ON product_acf.codigo = lengths.codigo AND lag_months <= 12 AND n_months > 12
    GROUP BY lengths.codigo, n_months
), tails AS (
    SELECT *, q_stat / 2 AS h,
           exp(ln(1 + h + h ** 2 / 2 + h ** 3 / 6 + h ** 4 / 24 + h ** 5 / 120) - h) AS p
    FROM statistics
)
SELECT codigo, n_months, q_stat, CASE WHEN p < 1e-300 THEN 0 ELSE p END AS p_value,
       coalesce(p < 0.05, false) AS autocorrelated
FROM tails
