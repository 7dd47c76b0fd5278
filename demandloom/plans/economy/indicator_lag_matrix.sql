-- uses: family_indicator_frame
SELECT familia, periodo, predictor, sold AS qty,
       lag(x, 1) OVER months AS lag_1, lag(x, 2) OVER months AS lag_2,
       lag(x, 3) OVER months AS lag_3, lag(x, 4) OVER months AS lag_4,
       lag(x, 6) OVER months AS lag_6
FROM (SELECT *, qty AS sold FROM family_indicator_frame)
UNPIVOT (x FOR predictor IN (COLUMNS(* EXCLUDE (familia, periodo, sold))))
WINDOW months AS (PARTITION BY familia, predictor ORDER BY periodo)
QUALIFY row_number() OVER months > 4
