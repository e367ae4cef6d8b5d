WITH g AS (
    SELECT spend_date, platform, account_id, campaign_id, campaign_name, cost, impressions, clicks, currency, COUNT(*) AS copies FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv') GROUP BY spend_date, platform, account_id, campaign_id, campaign_name, cost, impressions, clicks, currency
)
SELECT spend_date AS day, platform AS dimension,
       SUM(CAST(cost AS DECIMAL(27,10)) * copies)::DOUBLE AS total,
       fsum(cost)::DOUBLE AS dedup_total,
       SUM(copies - 1) AS duplicate_rows
FROM g GROUP BY spend_date, platform
