WITH loads AS (
  SELECT spend_date AS day, platform AS dimension, cost, DATE '2025-05-31' - spend_date AS day_age,
    greatest(0, ceil((epoch(loaded_at) - epoch((spend_date + 1)::TIMESTAMP) - 43200) / 86400))::INTEGER AS age
  FROM ad_spend
  WHERE spend_date <= DATE '2025-05-31' AND loaded_at <= TIMESTAMPTZ '2025-06-01 12:00:00+00'
    AND platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
), ages AS (
  SELECT dimension, day_age, age, count(*) AS n FROM loads GROUP BY ALL
), growth AS (
  SELECT dimension, a, coalesce(sum(n) FILTER (age <= a + 1) / nullif(sum(n) FILTER (age <= a), 0), 1) AS growth
  FROM ages JOIN (SELECT unnest(range(120)) AS a) ON day_age > a
  GROUP BY ALL
), totals AS (
  SELECT day, dimension, day_age, sum(cost) AS loaded_total FROM loads GROUP BY ALL
), projected AS (
  SELECT day, dimension, t.day_age, loaded_total,
    loaded_total * coalesce((SELECT product(growth) FROM growth g WHERE g.dimension = t.dimension AND a >= t.day_age), 1) AS projected_total
  FROM totals t
)
SELECT p.day, p.dimension, p.loaded_total, p.projected_total,
  CASE WHEN p.loaded_total IS NULL OR p.loaded_total = 0 THEN 'ZERO' WHEN p.loaded_total < 0 THEN 'NEGATIVE'
    WHEN p.loaded_total < 0.05 * q.loaded_total THEN 'DROP' WHEN p.loaded_total > 1.5 * q.loaded_total THEN 'SPIKE' ELSE 'OK' END AS loaded_status,
  CASE WHEN p.projected_total IS NULL OR p.projected_total = 0 THEN 'ZERO' WHEN p.projected_total < 0 THEN 'NEGATIVE'
    WHEN p.projected_total < 0.05 * q.projected_total THEN 'DROP' WHEN p.projected_total > 1.5 * q.projected_total THEN 'SPIKE' ELSE 'OK' END AS projected_status
FROM projected p LEFT JOIN projected q ON q.day = p.day - 1 AND q.dimension = p.dimension
WHERE p.day_age < 120
