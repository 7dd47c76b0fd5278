WITH latest AS (
    SELECT response_id, url, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS page
    FROM credit_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY url)
)
SELECT response_id, url, json_extract(page, '$.value[*]') AS records,
       coalesce(nullif(json_extract_string(page, '$."@odata.nextLink"'), ''),
                nullif(json_extract_string(page, '$."odata.nextLink"'), '')) AS next_url
FROM latest
WHERE json_type(page) = 'OBJECT'
