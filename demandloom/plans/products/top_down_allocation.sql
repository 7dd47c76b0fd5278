-- uses: family_product_months, sales_calendar
WITH aged AS (
    SELECT *, (SELECT max(periodo) FROM sales_calendar) AS last_month,
           date_diff('month', periodo, (SELECT max(periodo) FROM sales_calendar)) AS age
    FROM family_product_months
), forecasts AS (
    SELECT familia, (last_month + INTERVAL (step) MONTH)::DATE AS periodo,
           sum(CASE WHEN age = 12 - step THEN qty ELSE 0 END) AS family_qty
    FROM (SELECT familia, last_month, age, qty, unnest([1, 2, 3]) AS step FROM aged)
    GROUP BY ALL
), recent AS (
    SELECT familia, codigo, sum(CASE WHEN age < 6 THEN qty ELSE 0 END) AS qty FROM aged GROUP BY ALL
), shares AS (
    SELECT familia, codigo, qty / nullif(sum(qty) OVER (PARTITION BY familia), 0) AS share
    FROM recent
)
SELECT codigo, periodo, familia, share, family_qty, family_qty * share AS product_qty, total_qty
FROM shares
JOIN forecasts USING (familia)
JOIN (SELECT periodo, sum(family_qty) AS total_qty FROM forecasts GROUP BY periodo) USING (periodo)
WHERE share IS NOT NULL
