-- uses: branch_monthly_series, branch_month_summary
WITH cells AS (
    FROM (
        SELECT codfil, periodo, series.qty, summary.* EXCLUDE (codfil, periodo, qty)
        FROM branch_monthly_series AS series
        LEFT JOIN branch_month_summary AS summary USING (codfil, periodo)
    ) UNPIVOT INCLUDE NULLS (x FOR covariate IN (COLUMNS(* EXCLUDE (codfil, periodo, qty))))
), wanted AS (
    SELECT codfil, covariate, qty, lag_months,
           (periodo - INTERVAL (lag_months) MONTH)::DATE AS periodo
    FROM (SELECT *, unnest(range(13))::INT AS lag_months FROM cells)
), pairs AS (
    SELECT codfil, covariate, lag_months, x, wanted.qty + 0 * x AS y
    FROM wanted LEFT JOIN cells USING (codfil, covariate, periodo)
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x + 0 * x AS rank_x,
           rank() OVER by_y + count(*) OVER by_y + 0 * x AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY codfil, covariate, lag_months ORDER BY round(x, 6)),
           by_y AS (PARTITION BY codfil, covariate, lag_months ORDER BY round(y, 6))
), correlated AS (
    SELECT codfil, covariate, lag_months, count(x) AS n,
           corr(x, y) AS r, corr(rank_x, rank_y) AS rho,
           n >= 3 AND min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y) AS is_defined
    FROM ranked
    GROUP BY codfil, covariate, lag_months
)
SELECT codfil, covariate, lag_months, n,
       CASE WHEN is_defined THEN if(abs(r) < 1e-9, 0, r) END AS pearson,
       CASE WHEN is_defined THEN if(abs(rho) < 1e-9, 0, rho) END AS spearman
FROM correlated
