-- uses: daily_sums
SELECT unique_id, count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds,
       CASE WHEN n_days < 12 THEN 'short' WHEN n_days < 30 THEN 'medium' ELSE 'long' END AS segment
FROM daily_sums
GROUP BY unique_id
