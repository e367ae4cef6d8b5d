SELECT MIN(row_id) AS first_row_id, COUNT(*) AS copies, LIST(row_id ORDER BY row_id) AS row_ids,
       spend_date, platform, cost, cost * (COUNT(*) - 1) AS extra_cost
FROM ad_spend GROUP BY spend_date, platform, account_id, campaign_id, campaign_name, cost, impressions, clicks, currency HAVING COUNT(*) >= 2
