-- uses: dated_sales
WITH leaders AS (
    SELECT codfil, coalesce(sum(qcom), 0) AS branch_qty,
           row_number() OVER (ORDER BY branch_qty DESC, codfil)::INT AS rank_no
    FROM dated_sales
    WHERE codfil IS NOT NULL
    GROUP BY codfil
)
SELECT dated_sales.* EXCLUDE (periodo), rank_no, branch_qty
FROM dated_sales JOIN leaders USING (codfil)
WHERE rank_no <= 5
