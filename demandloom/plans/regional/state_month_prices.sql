WITH quotes AS (
    SELECT *, try_strptime(trim(data_cotacao, ' '), ['%d/%m/%Y', '%Y-%m-%d']) AS moment
    FROM crop_prices
    WHERE uf IS NOT NULL AND isfinite(preco)
      AND cultura IN ('feijao', 'laranja', 'trigo', 'soja', 'milho')
      AND regexp_full_match(data_cotacao, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *')
)
SELECT uf, date_trunc('month', moment)::DATE AS periodo,
       avg(preco) FILTER (cultura = 'feijao') AS preco_feijao,
       avg(preco) FILTER (cultura = 'laranja') AS preco_laranja,
       avg(preco) FILTER (cultura = 'trigo') AS preco_trigo,
       avg(preco) FILTER (cultura = 'soja') AS preco_soja,
       avg(preco) FILTER (cultura = 'milho') AS preco_milho
FROM quotes
WHERE year(moment) > 0
GROUP BY ALL
