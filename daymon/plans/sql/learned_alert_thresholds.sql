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
r AS (SELECT *, total / prev_total AS ratio FROM x WHERE total > 0 AND prev_total > 0),
ranked AS (
    SELECT dimension, ratio, count(*) OVER (PARTITION BY dimension) AS n,
        row_number() OVER (PARTITION BY dimension ORDER BY ratio) AS low, row_number() OVER (PARTITION BY dimension ORDER BY ratio DESC) AS high
    FROM r WHERE day < DATE '2025-01-01'
),
l AS (
    SELECT dimension, n, max(ratio) FILTER (low = n // 100 + 1) AS drop_ratio, max(ratio) FILTER (high = n // 100 + 1) AS spike_ratio
    FROM ranked WHERE n >= 100 GROUP BY ALL
)
SELECT l.dimension, l.n AS learning_days, l.drop_ratio, l.spike_ratio, count(r.day) AS test_days,
    count(*) FILTER (r.status IN ('DROP', 'SPIKE')) AS fixed_alerts,
    count(*) FILTER (r.ratio < l.drop_ratio OR r.ratio > l.spike_ratio) AS learned_alerts
FROM l LEFT JOIN r ON r.dimension = l.dimension AND r.day >= DATE '2025-01-01'
GROUP BY ALL
