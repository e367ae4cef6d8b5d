WITH cal AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-05-01', DATE '2025-05-31', INTERVAL 1 DAY) t(g)
),
wide AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-05-01' - INTERVAL 30 DAY, DATE '2025-05-31', INTERVAL 1 DAY) t(g)
),
seen AS (SELECT DISTINCT spend_date AS day FROM ad_spend),
miss AS (SELECT w.day FROM wide w WHERE w.day NOT IN (SELECT day FROM seen WHERE day IS NOT NULL)),
comp AS (
    SELECT c.day, 'media_gold' AS dataset, 'ad_spend' AS table_name,
           CAST(COUNT(m.day) AS INTEGER) AS missing_count,
           CASE WHEN COUNT(m.day) = 0 THEN 'OK' ELSE 'ERROR' END AS completeness_status,
           COALESCE(LIST(strftime(m.day, '%Y-%m-%d') ORDER BY m.day) FILTER (WHERE m.day IS NOT NULL), CAST([] AS VARCHAR[])) AS missing_dates
    FROM cal c LEFT JOIN miss m ON m.day BETWEEN c.day - INTERVAL 30 DAY AND c.day
    GROUP BY c.day
)
SELECT day, dataset, table_name, missing_count, completeness_status, missing_dates FROM comp
