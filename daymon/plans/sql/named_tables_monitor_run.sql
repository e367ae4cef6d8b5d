WITH src AS (
    SELECT 'orders' AS t, CAST(o_orderdate AS DATE) AS day, o_orderpriority AS dimension, o_totalprice AS v FROM orders
    UNION ALL SELECT 'lineitem', CAST(l_shipdate AS DATE), l_returnflag, l_extendedprice FROM lineitem
    UNION ALL SELECT 'events', CAST(ts AS DATE), event_type, value FROM events
),
seen AS (SELECT DISTINCT t, day FROM src WHERE day IS NOT NULL),
span AS (SELECT t, min(day) AS s, max(day) AS e FROM seen GROUP BY t),
wide AS (SELECT t, CAST(unnest(generate_series(s - INTERVAL 30 DAY, e, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
miss AS (SELECT w.t, w.day FROM wide w ANTI JOIN seen USING (t, day)),
dt AS (SELECT t, day, dimension, fsum(v)::DOUBLE AS total FROM src WHERE day IS NOT NULL AND dimension IS NOT NULL GROUP BY ALL),
cur AS (
    SELECT d.t, d.day, d.dimension, d.total, p.total AS prev_total
    FROM dt d LEFT JOIN dt p ON p.t = d.t AND p.dimension = d.dimension AND p.day = d.day - INTERVAL 1 DAY
),
comp AS (
    SELECT c.t, c.day, CAST(COUNT(m.day) AS INTEGER) AS missing_count,
           CASE WHEN COUNT(m.day) = 0 THEN 'OK' ELSE 'ERROR' END AS completeness_status,
           COALESCE(LIST(strftime(m.day, '%Y-%m-%d') ORDER BY m.day) FILTER (WHERE m.day IS NOT NULL), CAST([] AS VARCHAR[])) AS missing_dates
    FROM seen c LEFT JOIN miss m ON m.t = c.t AND m.day BETWEEN c.day - INTERVAL 30 DAY AND c.day
    GROUP BY c.t, c.day
)
SELECT m.day, 'shop' AS dataset, m.t AS table_name, m.dimension,
       CAST(ROUND(CAST(CAST(total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total,
       CAST(ROUND(CAST(CAST(prev_total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS prev_total,
       CAST(ROUND(CAST(CAST(CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_change,
       CASE WHEN total IS NULL OR total = 0 THEN 'ZERO' WHEN total < 0 THEN 'NEGATIVE' WHEN total < prev_total * CAST(0.05 AS DOUBLE) THEN 'DROP' WHEN total > prev_total * CAST(1.5 AS DOUBLE) THEN 'SPIKE' ELSE 'OK' END AS status,
       c.missing_count, c.completeness_status, c.missing_dates, TIMESTAMPTZ '2025-06-01 12:00:00+00' AS created_at
FROM cur m JOIN comp c ON m.t = c.t AND m.day = c.day
