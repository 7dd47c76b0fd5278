-- uses: daily_sums
SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC)::INT AS from_end,
       from_end <= 7 AND count(*) OVER (PARTITION BY unique_id) > 7 AS is_test,
       from_end <= 7 AS is_tail
FROM daily_sums
