SELECT campaign_id, CAST(COUNT(*) AS DOUBLE) AS rows_estimate, COUNT(*) / (SELECT COUNT(*) FROM ad_spend) AS share
FROM ad_spend GROUP BY campaign_id HAVING COUNT(*) / (SELECT COUNT(*) FROM ad_spend) >= 0.01
