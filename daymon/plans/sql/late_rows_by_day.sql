SELECT spend_date AS day, platform AS dimension, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at > (CAST(spend_date + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC')) AS late_rows,
       fsum(cost) FILTER (WHERE loaded_at > (CAST(spend_date + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'))::DOUBLE AS late_cost,
       MAX(loaded_at) AS last_loaded_at
FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
GROUP BY spend_date, platform HAVING COUNT(*) FILTER (WHERE loaded_at > (CAST(spend_date + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC')) > 0
