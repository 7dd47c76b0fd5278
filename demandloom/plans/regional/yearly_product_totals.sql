-- uses: dated_sales
SELECT ano, cod, coalesce(sum(qcom), 0) AS qty,
       row_number() OVER (ORDER BY qty, ano, cod) AS rank_no
FROM dated_sales
WHERE cod IS NOT NULL AND ano BETWEEN 1900 AND 2100
GROUP BY ano, cod
