WITH lg AS (
    SELECT DISTINCT * FROM audit_log WHERE dataset = 'media_gold' AND table_name = 'ad_spend' AND dimension IS NOT NULL
),
dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
cur AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
    WHERE d.day IN (SELECT day FROM lg)
),
metric AS (SELECT day, dimension, CAST(ROUND(CAST(CAST(total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total, CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status FROM cur)
SELECT COALESCE(l.day, m.day) AS day, COALESCE(l.dimension, m.dimension) AS dimension,
       l.total AS logged_total, m.total AS current_total, l.status AS logged_status, m.status AS current_status
FROM lg l FULL OUTER JOIN metric m ON l.day = m.day AND l.dimension = m.dimension
WHERE l.day IS NULL OR m.day IS NULL OR l.total IS DISTINCT FROM m.total OR l.status IS DISTINCT FROM m.status
