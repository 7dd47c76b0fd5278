SELECT unique_id, ds, sum(y) AS y
FROM daily_demand
WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND isfinite(y)
GROUP BY unique_id, ds
