SELECT row_id, spend_date AS day, platform AS dimension, account_id, campaign_id, cost,
       CASE WHEN cost IS NULL THEN 'NULL' WHEN cost = 0 THEN 'ZERO' ELSE 'NEGATIVE' END AS kind
FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv') AND (cost IS NULL OR cost <= 0)
