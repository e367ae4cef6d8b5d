WITH dt AS (
    SELECT spend_date AS day, platform AS dimension, fsum(cost)::DOUBLE AS total
    FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
    GROUP BY ALL
),
x AS (
    SELECT d.day, d.dimension, d.total, p.total AS prev_total,
        CASE WHEN d.total IS NULL OR d.total = 0 THEN 'ZERO' WHEN d.total < 0 THEN 'NEGATIVE' WHEN d.total < p.total * 0.05 THEN 'DROP' WHEN d.total > p.total * 1.5 THEN 'SPIKE' ELSE 'OK' END AS status
    FROM dt d LEFT JOIN dt p ON p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
),
a AS (SELECT * FROM ad_spend WHERE platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')),
days AS (
    SELECT dimension, unnest(generate_series(date_trunc('month', first)::TIMESTAMP, last_day(final)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day, first, final
    FROM (SELECT dimension, min(day) AS first, (SELECT max(spend_date) FROM ad_spend) AS final FROM dt GROUP BY dimension)
),
counted AS (
    SELECT spend_date AS day, platform AS dimension, count(*) AS rows,
        count(*) FILTER (loaded_at > (CAST(spend_date + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC')) AS late_rows,
        count(*) - count(DISTINCT (account_id, campaign_id, campaign_name, cost, impressions, clicks, currency)) AS duplicate_rows,
        count(*) FILTER (cost IS NULL OR cost <= 0) AS bad_cost_rows
    FROM a GROUP BY ALL
)
SELECT date_trunc('month', d.day)::DATE AS month, d.dimension,
    count(*) FILTER (x.day IS NULL AND d.day BETWEEN d.first AND d.final) AS missing_days,
    count(*) FILTER (x.status <> 'OK') AS alert_days, coalesce(sum(c.rows), 0)::BIGINT AS rows, coalesce(sum(c.late_rows), 0)::BIGINT AS late_rows,
    coalesce(sum(c.duplicate_rows), 0)::BIGINT AS duplicate_rows, coalesce(sum(c.bad_cost_rows), 0)::BIGINT AS bad_cost_rows
FROM days d LEFT JOIN x ON x.day = d.day AND x.dimension = d.dimension LEFT JOIN counted c ON c.day = d.day AND c.dimension = d.dimension
GROUP BY ALL
