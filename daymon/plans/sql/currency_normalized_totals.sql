WITH c AS (
    SELECT s.spend_date AS day, s.platform AS dimension, s.cost,
        CASE WHEN lower(s.currency) = 'brl' THEN 1.0::DOUBLE ELSE (
            SELECT arg_max(f.brl_per_unit, (f.rate_date, f.published_at, f.rate_id)) FROM fx_rates f
            WHERE lower(f.currency) = lower(s.currency) AND f.rate_date <= s.spend_date AND f.brl_per_unit IS NOT NULL
        ) END AS rate
    FROM ad_spend s WHERE s.platform IN ('facebook','twitter','youtube','google_ads','tiktok','pinterest','bing','amazon','twitch','dv')
)
SELECT day, dimension, fsum(cost * rate)::DOUBLE AS total_brl, count(*) FILTER (cost IS NOT NULL AND rate IS NULL) AS unconverted_rows
FROM c GROUP BY day, dimension
