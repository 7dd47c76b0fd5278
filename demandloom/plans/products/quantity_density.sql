-- uses: family_product_months
WITH shapes AS (
    SELECT familia, min(qty) AS low, max(qty) AS high,
           stddev_samp(qty) * pow(count(*), -0.2) AS bandwidth, unnest(range(200))::INT AS grid_no
    FROM family_product_months
    GROUP BY familia
    HAVING min(qty) < max(qty)
), grid AS (
    SELECT familia, grid_no, low + grid_no / 199 * (high - low) AS x, bandwidth FROM shapes
), estimates AS (
    SELECT familia, grid_no, x, bandwidth,
           avg(exp(-pow((x - qty) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN family_product_months USING (familia)
    GROUP BY familia, grid_no, x, bandwidth
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM estimates
