WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
s AS (
    SELECT d.day, d.dimension, d.total,
           CASE WHEN t.day_total IS NULL OR t.day_total = 0 THEN NULL ELSE d.total / t.day_total * 100 END AS share
    FROM dt d JOIN (SELECT day, fsum(total)::DOUBLE AS day_total FROM dt GROUP BY day) t ON t.day = d.day
)
SELECT c.day, c.dimension, c.total, c.share, p.share AS prev_share, c.share - p.share AS share_change
FROM s c LEFT JOIN s p ON p.dimension = c.dimension AND p.day = c.day - INTERVAL 1 DAY
