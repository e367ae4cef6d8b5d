SELECT platform, MIN(spend_date) AS first_day, MAX(spend_date) AS last_day,
       COUNT(DISTINCT spend_date) AS days_present, COUNT(*) AS rows
FROM ad_spend GROUP BY platform
