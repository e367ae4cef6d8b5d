WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
x AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
),
y AS (
    SELECT day, dimension, CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS pct_change, CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status FROM x
),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY ABS(pct_change) DESC, dimension COLLATE "C" ASC) AS rn
    FROM y WHERE pct_change IS NOT NULL
)
SELECT day, CAST(rn AS INTEGER) AS rank, dimension, pct_change, status FROM r WHERE rn <= 3
