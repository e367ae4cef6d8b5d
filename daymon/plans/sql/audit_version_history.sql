-- Repeats every run: the totals that run R saw, then the runs at which they differ from the run before.
WITH runs AS (
  SELECT unnest(generate_series((SELECT min(spend_date) FROM ad_spend), (SELECT max(loaded_at) FROM ad_spend)::DATE + 1, INTERVAL 1 DAY))::DATE AS run_day
), loads AS (
  SELECT spend_date AS day, platform AS dimension, loaded_at, sum(cost::DECIMAL(38, 4)) AS cost
  FROM ad_spend
  WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
  GROUP BY ALL
), seen AS (
  SELECT day, dimension, run_day, sum(cost)::DOUBLE AS total
  FROM loads JOIN runs ON day <= run_day AND loaded_at <= (run_day + 1)::TIMESTAMP::TIMESTAMPTZ + INTERVAL 12 HOUR
  GROUP BY ALL
), compared AS (
  SELECT s.day, s.dimension, s.run_day, round(s.total, 2) AS total, round(p.total, 2) AS prev_total,
    CASE WHEN s.total IS NULL OR s.total = 0 THEN 'ZERO' WHEN s.total < 0 THEN 'NEGATIVE'
      WHEN s.total < 0.05 * p.total THEN 'DROP' WHEN s.total > 1.5 * p.total THEN 'SPIKE' ELSE 'OK' END AS status
  FROM seen s LEFT JOIN seen p ON p.day = s.day - 1 AND p.dimension = s.dimension AND p.run_day = s.run_day
), changed AS (
  SELECT * FROM compared
  WINDOW w AS (PARTITION BY day, dimension ORDER BY run_day)
  QUALIFY row_number() OVER w = 1 OR total IS DISTINCT FROM lag(total) OVER w
    OR prev_total IS DISTINCT FROM lag(prev_total) OVER w OR status <> lag(status) OVER w
)
SELECT day, dimension, (row_number() OVER w)::INTEGER AS version, run_day, lead(run_day) OVER w AS replaced_on, total, prev_total, status
FROM changed
WINDOW w AS (PARTITION BY day, dimension ORDER BY run_day)
