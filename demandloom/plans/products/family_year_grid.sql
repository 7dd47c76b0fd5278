-- uses: family_product_months
SELECT familia, year(periodo)::INT AS ano,
       sum(if(month(periodo) = 1, qty, 0)) AS month_01,
       sum(if(month(periodo) = 2, qty, 0)) AS month_02,
       sum(if(month(periodo) = 3, qty, 0)) AS month_03,
       sum(if(month(periodo) = 4, qty, 0)) AS month_04,
       sum(if(month(periodo) = 5, qty, 0)) AS month_05,
       sum(if(month(periodo) = 6, qty, 0)) AS month_06,
       sum(if(month(periodo) = 7, qty, 0)) AS month_07,
       sum(if(month(periodo) = 8, qty, 0)) AS month_08,
       sum(if(month(periodo) = 9, qty, 0)) AS month_09,
       sum(if(month(periodo) = 10, qty, 0)) AS month_10,
       sum(if(month(periodo) = 11, qty, 0)) AS month_11,
       sum(if(month(periodo) = 12, qty, 0)) AS month_12,
       sum(qty) AS total_qty
FROM family_product_months
GROUP BY ALL
