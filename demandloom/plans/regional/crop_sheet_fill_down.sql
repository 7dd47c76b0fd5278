WITH filled AS (
    SELECT * REPLACE (
        arg_max(municipio, row_no) FILTER (trim(municipio, ' ') <> '') OVER sheet AS municipio,
        arg_max(produto, row_no) FILTER (trim(produto, ' ') <> '') OVER sheet AS produto)
    FROM crop_output
    WINDOW sheet AS (PARTITION BY sheet_file ORDER BY row_no)
)
SELECT *, row_number() OVER in_order = 1 OR produto IS DISTINCT FROM lag(produto) OVER in_order
          AS starts_run
FROM filled
WINDOW in_order AS (PARTITION BY sheet_file ORDER BY row_no)
