WITH days AS (
    SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY) t(g)
),
seen AS (
    SELECT d.day, a.platform AS dimension, a.spend_date, a.cost
    FROM days d JOIN ad_spend a
      ON a.spend_date IN (d.day, d.day - INTERVAL 1 DAY)
     AND a.loaded_at <= CAST(d.day + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'
    WHERE a.platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
),
agg AS (
    SELECT day, dimension,
           COUNT(*) FILTER (WHERE spend_date = day) AS n_cur,
           COUNT(*) FILTER (WHERE spend_date <> day) AS n_prev,
           fsum(cost) FILTER (WHERE spend_date = day)::DOUBLE AS total,
           fsum(cost) FILTER (WHERE spend_date <> day)::DOUBLE AS prev_total
    FROM seen GROUP BY day, dimension
)
SELECT day, 'media_gold' AS dataset, 'ad_spend' AS table_name, dimension,
       CAST(ROUND(CAST(CAST(total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total, CAST(ROUND(CAST(CAST(prev_total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS prev_total,
       CAST(ROUND(CAST(CAST(CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_change, CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN prev_total IS NOT NULL AND total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN prev_total IS NOT NULL AND total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status
FROM agg WHERE n_cur > 0
