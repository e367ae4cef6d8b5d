WITH m AS (
SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2023-07-01', DATE '2025-06-30', INTERVAL 1 DAY) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT DISTINCT spend_date FROM ad_spend WHERE spend_date IS NOT NULL)
),
g AS (SELECT day, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS grp FROM m)
SELECT MIN(day) AS run_start, MAX(day) AS run_end, CAST(MAX(day) - MIN(day) + 1 AS INTEGER) AS run_days
FROM g GROUP BY grp
