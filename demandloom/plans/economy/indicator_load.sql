WITH cells AS (
    SELECT source_file, line_no, trim(split_part(line_text, ';', 1), ' ') AS day_text,
           trim(unnest(string_split(line_text, ';')), ' ') AS cell,
           generate_subscripts(string_split(line_text, ';'), 1) AS column_no
    FROM indicator_lines
), typed AS (
    SELECT source_file, body.line_no, column_no, strip_accents(lower(header.cell)) AS indicator,
           CASE WHEN regexp_full_match(body.day_text, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
                THEN try_strptime(body.day_text, ['%d/%m/%Y', '%Y-%m-%d']) END AS moment,
           replace(body.cell, '.', '') AS digits
    FROM cells AS body JOIN cells AS header USING (source_file, column_no)
    WHERE header.line_no = 1 AND body.line_no > 1 AND column_no > 1 AND header.cell <> ''
)
SELECT indicator, date_trunc('month', moment)::DATE AS periodo,
       replace(last(digits ORDER BY source_file, line_no, column_no), ',', '.')::DOUBLE
           AS indicator_value
FROM typed
WHERE year(moment) > 0 AND regexp_full_match(digits, '-?\d+(,\d+)?')
GROUP BY ALL
