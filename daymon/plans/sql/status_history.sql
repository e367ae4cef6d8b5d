SELECT dataset, table_name, dimension, status, COUNT(*) AS rows, MIN(day) AS first_day, MAX(day) AS last_day
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY dataset, table_name, dimension, status
