-- uses: main_crops
SELECT produto, count(*) AS n_towns, count(*) FILTER (rank_no = 1) AS n_towns_led,
       avg(share) AS mean_share
FROM main_crops
GROUP BY produto
