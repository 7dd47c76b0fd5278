-- uses: macro_panel
WITH correlations AS (
    SELECT codigo, indicator, count(x) AS n,
           CASE WHEN min(x) < max(x) AND count(DISTINCT venda) FILTER (x IS NOT NULL) > 1
                THEN corr(venda, x) END AS r
    FROM macro_panel
    UNPIVOT INCLUDE NULLS (x FOR indicator IN (COLUMNS(* EXCLUDE (codigo, periodo, venda))))
    GROUP BY codigo, indicator
)
SELECT codigo, indicator, n, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation,
       coalesce(round(abs(r), 6) > 0.4, false) AS strong,
       row_number() OVER (
           PARTITION BY codigo ORDER BY round(abs(r), 6) DESC NULLS LAST, indicator
       )::INT AS rank_no
FROM correlations
