WITH miss AS (
SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-05-10', DATE '2025-05-20', INTERVAL 1 DAY) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT DISTINCT spend_date FROM ad_spend WHERE spend_date IS NOT NULL)
)
SELECT DATE '2025-05-20' AS day, 'media_gold' AS dataset, 'ad_spend' AS table_name,
       CAST(COUNT(day) AS INTEGER) AS missing_count,
       CASE WHEN COUNT(day) = 0 THEN 'OK' ELSE 'ERROR' END AS completeness_status,
       COALESCE(LIST(strftime(day, '%Y-%m-%d') ORDER BY day), CAST([] AS VARCHAR[])) AS missing_dates
FROM miss
