WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY spend_date, platform
),
x AS (SELECT day, dimension, total, LAG(total) OVER (PARTITION BY dimension ORDER BY day) AS prev_total FROM dt)
SELECT day, dimension, total, prev_total, CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS pct_change, CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status FROM x
