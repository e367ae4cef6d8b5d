WITH r AS (
    SELECT platform, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - spend_date AS delay,
           loaded_at > (CAST(spend_date + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC') AS late
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
)
SELECT platform AS dimension, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       COUNT(*) FILTER (WHERE delay <= 1) AS within_1_day,
       COUNT(*) FILTER (WHERE delay <= 7) AS within_7_days,
       COUNT(*) FILTER (WHERE delay <= 30) AS within_30_days,
       COUNT(*) FILTER (WHERE delay > 30) AS over_30_days,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY platform
