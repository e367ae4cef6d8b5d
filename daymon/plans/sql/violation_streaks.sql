WITH f AS (
    SELECT dataset, table_name, dimension, day, LIST(DISTINCT status) AS sts
    FROM audit_log WHERE dimension IS NOT NULL AND (status IS NOT NULL AND status <> 'OK')
    GROUP BY dataset, table_name, dimension, day
),
g AS (
    SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY dataset, table_name, dimension ORDER BY day) AS INTEGER) AS grp FROM f
)
SELECT dataset, table_name, dimension, MIN(day) AS streak_start, MAX(day) AS streak_end, CAST(COUNT(*) AS INTEGER) AS days,
       list_sort(list_distinct(flatten(LIST(sts)))) AS statuses
FROM g GROUP BY dataset, table_name, dimension, grp
