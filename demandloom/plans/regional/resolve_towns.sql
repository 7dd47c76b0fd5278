WITH corrections AS (
    SELECT xmun, min(nome_correto) AS correction,
           list(DISTINCT strip_accents(lower(trim(nome_correto, ' ')))) AS folded
    FROM town_aliases
    WHERE nome_correto IS NOT NULL
    GROUP BY xmun
), register AS (
    SELECT strip_accents(lower(trim(nome_oficial, ' '))) AS name, list(gazetteer) AS towns
    FROM gazetteer
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN folded IS NULL THEN 'unlisted' WHEN len(folded) > 1 THEN 'conflict'
                   WHEN towns IS NULL THEN 'unknown' WHEN len(towns) > 1 THEN 'ambiguous'
                   ELSE 'matched' END AS status
    FROM (SELECT xmun, count(*) AS n_rows FROM branch_sales WHERE xmun IS NOT NULL GROUP BY xmun)
    LEFT JOIN corrections USING (xmun)
    LEFT JOIN register ON name = folded[1]
)
SELECT xmun, n_rows, status, CASE WHEN status <> 'conflict' THEN correction END AS nome_correto,
       unnest(CASE WHEN status = 'matched' THEN towns[1] END)
FROM judged
