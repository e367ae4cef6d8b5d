WITH cells AS (
  SELECT date_trunc('month', spend_date)::DATE AS month,
    unnest(['platform', 'account_id', 'campaign_id', 'campaign_name', 'currency', 'cost', 'impressions', 'clicks']) AS column_name,
    unnest([platform, account_id::VARCHAR, campaign_id::VARCHAR, campaign_name, currency, NULL, NULL, NULL]) AS text,
    unnest([NULL, NULL, NULL, NULL, NULL, cost, impressions::DOUBLE, clicks::DOUBLE]) AS number
  FROM ad_spend
), sizes AS (
  SELECT month, column_name, count(*) AS rows, count(*) FILTER (text IS NOT NULL OR number IS NOT NULL) AS filled FROM cells GROUP BY ALL
), shares AS (
  SELECT month, column_name, text, number, count(*) / any_value(filled) AS share
  FROM cells JOIN sizes USING (month, column_name)
  WHERE text IS NOT NULL OR number IS NOT NULL
  GROUP BY ALL
), signed AS (
  SELECT month, column_name, text, number, sum(share) AS gap FROM (
    FROM shares UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, column_name, text, number, -share FROM shares
  ) GROUP BY ALL
), summed AS (
  SELECT *, sum(gap) OVER (PARTITION BY month, column_name ORDER BY number) AS below FROM signed
), distances AS (
  SELECT month, column_name, CASE WHEN count(text) > 0 THEN sum(abs(gap)) / 2 ELSE max(abs(below)) END AS distance FROM summed GROUP BY ALL
)
SELECT s.month, s.column_name, s.rows, (s.rows - s.filled) / s.rows AS null_share, CASE WHEN s.filled > 0 AND p.filled > 0 THEN distance END AS distance
FROM sizes s
LEFT JOIN sizes p ON p.month = s.month - INTERVAL 1 MONTH AND p.column_name = s.column_name
LEFT JOIN distances d ON d.month = s.month AND d.column_name = s.column_name
