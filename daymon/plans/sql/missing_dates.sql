SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2023-07-01', DATE '2025-06-30', INTERVAL 1 DAY) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT DISTINCT spend_date FROM ad_spend WHERE spend_date IS NOT NULL)
