WITH lg AS (
    SELECT day, MAX(created_at) AS logged_at FROM audit_log
    WHERE dataset = 'media_gold' AND table_name = 'ad_spend' GROUP BY day
),
stale AS (
    SELECT l.day, COUNT(*) AS late_rows, MAX(l.logged_at) AS logged_at, MAX(a.loaded_at) AS last_loaded_at
    FROM lg l JOIN ad_spend a ON a.spend_date IN (l.day, l.day - INTERVAL 1 DAY) AND a.loaded_at > l.logged_at
    WHERE a.platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY l.day
)
SELECT * FROM stale
