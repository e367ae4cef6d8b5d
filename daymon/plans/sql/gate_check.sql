WITH t AS (SELECT * FROM audit_log WHERE dataset = 'media_gold' AND table_name = 'ad_spend'),
m AS (SELECT MAX(day) AS day FROM t)
SELECT (SELECT day FROM m) AS day, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) AS violation_count,
       COUNT(*) FILTER (WHERE completeness_status = 'ERROR') AS gap_rows,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) = 0 AS passed
FROM t WHERE day = (SELECT day FROM m)
