-- uses: resolve_towns, readable_pages
WITH RECURSIVE walks AS (
    SELECT DISTINCT cod_ibge, 'https://credit.example/custeio?town=' || cod_ibge AS url,
           []::BIGINT[] AS seen
    FROM resolve_towns
    WHERE status = 'matched'
    UNION ALL
    SELECT cod_ibge, next_url, list_append(seen, response_id)
    FROM walks JOIN readable_pages USING (url)
    WHERE NOT list_contains(seen, response_id)
)
SELECT cod_ibge, unnest(seen) AS response_id FROM walks WHERE url IS NULL
