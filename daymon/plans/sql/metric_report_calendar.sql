WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
cur AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total, p.day IS NOT NULL AS has_prev
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
    WHERE d.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
),
metric AS (
    SELECT day, 'media_gold' AS dataset, 'ad_spend' AS table_name, dimension,
           CAST(ROUND(CAST(CAST(total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total, CAST(ROUND(CAST(CAST(prev_total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS prev_total,
           CAST(ROUND(CAST(CAST(CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_change,
           CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status
    FROM cur
)
SELECT * FROM metric
