WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
x AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
)
SELECT day, dimension, total, prev_total, CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS pct_change FROM x
