WITH logged AS (SELECT DISTINCT dataset, table_name, day FROM audit_log),
span AS (SELECT dataset, table_name, MIN(day) AS f, MAX(day) AS l FROM logged GROUP BY dataset, table_name),
days AS (
    SELECT s.dataset, s.table_name, CAST(g AS DATE) AS day
    FROM span s, generate_series(s.f, s.l, INTERVAL 1 DAY) t(g)
)
SELECT d.dataset, d.table_name, d.day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.dataset = d.dataset AND l.table_name = d.table_name AND l.day = d.day)
