-- uses: product_month_sales, family_product_months
WITH scoped AS (
    SELECT 'all' AS scope, '' AS familia, qty FROM product_month_sales
    UNION ALL
    SELECT 'family', familia, qty FROM family_product_months
), binned AS (
    SELECT *, min(qty) OVER (PARTITION BY scope, familia) AS low,
           floor((qty - low) / 500)::BIGINT AS bin_no
    FROM scoped
)
SELECT scope, familia, bin_no, low + 500 * bin_no AS bin_start, count(*) AS n
FROM binned
GROUP BY ALL
