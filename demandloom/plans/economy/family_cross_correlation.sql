-- uses: family_indicator_pairs
WITH scores AS (
    SELECT familia, indicator, periodo,
           CASE WHEN min(qty) OVER pair < max(qty) OVER pair
                THEN (qty - avg(qty) OVER pair) / stddev_pop(qty) OVER pair END AS y,
           CASE WHEN min(indicator_value) OVER pair < max(indicator_value) OVER pair
                THEN (indicator_value - avg(indicator_value) OVER pair)
                     / stddev_pop(indicator_value) OVER pair END AS x
    FROM family_indicator_pairs
    WINDOW pair AS (PARTITION BY familia, indicator)
), lags AS (
    SELECT familia, indicator,
           date_diff('month', earlier.periodo, later.periodo)::INT AS lag_months,
           avg(later.y * earlier.x) AS ccf
    FROM scores AS later JOIN scores AS earlier USING (familia, indicator)
    WHERE lag_months BETWEEN 0 AND 12
    GROUP BY ALL
)
SELECT *, coalesce(abs(ccf) > 0.3, false) AS important,
       CASE WHEN important THEN row_number() OVER strongest_first END::INT AS rank_no
FROM lags
WINDOW strongest_first AS (PARTITION BY familia, indicator ORDER BY abs(ccf) DESC, lag_months)
