-- uses: crop_sheet_fill_down, resolve_towns
WITH shares AS (
    SELECT municipio, produto, avg(percentual_utilizado) AS share
    FROM crop_sheet_fill_down
    WHERE municipio IS NOT NULL AND produto IS NOT NULL AND quant_produzida_t IS NOT NULL
      AND isfinite(percentual_utilizado) AND codigo IN (SELECT cod_ibge FROM resolve_towns)
    GROUP BY ALL
), ranked AS (
    SELECT municipio, produto, (row_number() OVER largest_first)::INT AS rank_no, share,
           sum(share) OVER largest_first AS cumulative_share
    FROM shares
    WINDOW largest_first AS (PARTITION BY municipio ORDER BY round(share, 6) DESC, produto)
)
FROM ranked
QUALIFY rank_no <= min(rank_no) FILTER (round(cumulative_share, 6) > 90)
                   OVER (PARTITION BY municipio)
