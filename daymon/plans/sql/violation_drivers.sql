WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY ALL
),
x AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total,
        CASE WHEN d.total IS NULL OR d.total = 0 THEN 'ZERO' WHEN d.total < 0 THEN 'NEGATIVE' WHEN d.total < p.total * 0.05 THEN 'DROP' WHEN d.total > p.total * 1.5 THEN 'SPIKE' ELSE 'OK' END AS status
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
),
c AS (
    SELECT spend_date AS day, platform AS dimension, campaign_id, coalesce(fsum(cost)::DOUBLE, 0) AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv') GROUP BY ALL
),
m AS (
    SELECT x.day, x.dimension, x.status, c.campaign_id,
        coalesce(max(c.total) FILTER (c.day = x.day), 0) AS total, coalesce(max(c.total) FILTER (c.day < x.day), 0) AS prev_total,
        coalesce(x.total, 0) - x.prev_total AS moved
    FROM x JOIN c ON c.dimension = x.dimension AND (c.day = x.day OR c.day = x.day - INTERVAL 1 DAY)
    WHERE x.status <> 'OK' AND x.prev_total IS NOT NULL
    GROUP BY x.day, x.dimension, x.status, c.campaign_id, x.total, x.prev_total
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY day, dimension ORDER BY abs(round(total - prev_total, 2)) DESC, campaign_id)::INTEGER AS rank
    FROM m WHERE round(total - prev_total, 2) <> 0
)
SELECT day, dimension, status, rank, campaign_id, total, prev_total, total - prev_total AS change,
    CASE WHEN moved <> 0 THEN (total - prev_total) / moved END AS share
FROM k WHERE rank <= 5
