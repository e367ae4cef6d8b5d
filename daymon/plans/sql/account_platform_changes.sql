WITH t AS (
    SELECT spend_date AS day, account_id, platform, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv') GROUP BY spend_date, account_id, platform
),
x AS (SELECT d.day, d.account_id, d.platform AS dimension, d.total, p.total AS prev_total FROM t d LEFT JOIN t p ON p.account_id = d.account_id AND p.platform = d.platform AND p.day = d.day - INTERVAL 1 DAY)
SELECT *, CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS pct_change, CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status FROM x
