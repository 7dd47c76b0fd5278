-- uses: resolve_towns, readable_pages, kept_pages
SELECT cod_ibge,
       CASE WHEN count(response_id) = 0 THEN 'failed' WHEN sum(len(records)) > 0 THEN 'ok'
            ELSE 'empty' END AS status,
       count(response_id) AS n_pages, coalesce(sum(len(records)), 0)::BIGINT AS n_records
FROM (SELECT DISTINCT cod_ibge FROM resolve_towns WHERE status = 'matched')
LEFT JOIN kept_pages USING (cod_ibge)
LEFT JOIN readable_pages USING (response_id)
GROUP BY cod_ibge
