-- uses: monthly_indicators
WITH grid AS (
    FROM monthly_indicators
    UNPIVOT INCLUDE NULLS (x FOR indicator IN (COLUMNS(* EXCLUDE (periodo))))
), known AS (
    FROM grid WHERE x IS NOT NULL
)
SELECT grid.indicator, grid.periodo,
       below.x + coalesce(
           (above.x - below.x) * date_diff('month', below.periodo, grid.periodo)
               / nullif(date_diff('month', below.periodo, above.periodo), 0),
           0) AS indicator_value,
       grid.x IS NULL AND below.x IS NOT NULL AS was_filled
FROM grid
ASOF LEFT JOIN known AS below ON grid.indicator = below.indicator AND grid.periodo >= below.periodo
ASOF LEFT JOIN known AS above ON grid.indicator = above.indicator AND grid.periodo <= above.periodo
