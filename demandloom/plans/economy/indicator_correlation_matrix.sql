-- uses: macro_month_totals
WITH cells AS (
    FROM macro_month_totals UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (periodo))))
), pairs AS (
    SELECT a.name AS var_a, b.name AS var_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells AS a JOIN cells AS b USING (periodo)
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x,
           rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY var_a, var_b ORDER BY x),
           by_y AS (PARTITION BY var_a, var_b ORDER BY y)
)
SELECT var_a, var_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL
            THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END AS spearman
FROM ranked
GROUP BY var_a, var_b
