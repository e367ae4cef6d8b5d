WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
)
SELECT CAST(d.day + INTERVAL 1 DAY AS DATE) AS day, d.dimension, d.total AS prev_total
FROM dt d
WHERE NOT EXISTS (SELECT 1 FROM dt n WHERE n.dimension = d.dimension AND n.day = d.day + INTERVAL 1 DAY)
  AND d.day + INTERVAL 1 DAY <= (SELECT MAX(spend_date) FROM ad_spend)
