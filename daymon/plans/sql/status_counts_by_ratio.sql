WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
x AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
),
grid AS (SELECT * FROM (VALUES (0.02), (0.05), (0.1)) a(drop_ratio), (VALUES (1.25), (1.5), (2.0)) b(spike_ratio)),
lab AS (
    SELECT CAST(g.drop_ratio AS DOUBLE) AS drop_ratio, CAST(g.spike_ratio AS DOUBLE) AS spike_ratio,
           CASE WHEN x.total IS NULL OR x.total = 0 THEN 'ZERO' WHEN x.total < 0 THEN 'NEGATIVE' WHEN x.prev_total IS NOT NULL AND x.total < x.prev_total * CAST(g.drop_ratio AS DOUBLE) THEN 'DROP' WHEN x.prev_total IS NOT NULL AND x.total > x.prev_total * CAST(g.spike_ratio AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status
    FROM x, grid g
)
SELECT drop_ratio, spike_ratio, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE status = 'ZERO') AS zero_count,
       COUNT(*) FILTER (WHERE status = 'NEGATIVE') AS negative_count,
       COUNT(*) FILTER (WHERE status = 'DROP') AS drop_count,
       COUNT(*) FILTER (WHERE status = 'SPIKE') AS spike_count,
       COUNT(*) FILTER (WHERE status = 'OK') AS ok_count
FROM lab GROUP BY drop_ratio, spike_ratio
