WITH p AS (
    SELECT DISTINCT platform AS dimension, spend_date AS day FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
),
span AS (SELECT dimension, MIN(day) AS f, MAX(day) AS l FROM p GROUP BY dimension),
inside AS (
    SELECT s.dimension, CAST(g AS DATE) AS day
    FROM span s, generate_series(s.f + INTERVAL 1 DAY, s.l - INTERVAL 1 DAY, INTERVAL 1 DAY) t(g)
    WHERE s.l - s.f >= 2
)
SELECT i.dimension, i.day FROM inside i
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.dimension = i.dimension AND p.day = i.day)
