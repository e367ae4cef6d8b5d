WITH lines AS (
    SELECT DISTINCT ON (export_file, line_no) * FROM spend_export
),
p AS (
    SELECT *, regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS t, regexp_replace(cost_text, '^\s+|\s+$', '', 'g') AS c
    FROM lines
),
q AS (
    SELECT *,
        CASE
          WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S%z')
          WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z') THEN try_strptime(substr(t, 1, 19) || '+00:00', '%Y-%m-%dT%H:%M:%S%z')
          WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t || '+00:00', '%Y-%m-%d %H:%M:%S%z')
          WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t || ' 00:00:00-03:00', '%Y-%m-%d %H:%M:%S%z')
          WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(t || ' -03:00', '%d/%m/%Y %H:%M %z')
        END AS instant,
        CASE WHEN regexp_full_match(c, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(c AS DOUBLE) END AS cost
    FROM p
),
typed AS (
    SELECT export_file, line_no,
           CAST(to_timestamp(floor((epoch(instant) - 10800) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
           platform, account_id, cost, currency, received_at, event_time, cost_text
    FROM q
),
repaired AS (
    SELECT *,
        list_filter(list_transform(string_split(export_file, '/')[:-2],
            lambda f: CASE WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(f AS DATE) END), lambda d: d IS NOT NULL)[-1] AS file_day,
        regexp_extract(regexp_replace(cost_text, '^\s+|\s+$', '', 'g'),
            '^(?:R\$\s*)?(-?(?:\d+|\d{1,3}(?:\.\d{3})+)(?:,\d+)?)$', 1) AS amount
    FROM typed WHERE day IS NULL OR cost IS NULL
)
SELECT export_file, line_no, coalesce(day, file_day) AS day, platform, account_id,
       coalesce(cost, TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DOUBLE)) AS cost, currency, received_at,
       CASE WHEN day IS NOT NULL THEN 'cost' WHEN cost IS NOT NULL THEN 'day' ELSE 'both' END AS repaired
FROM repaired
WHERE coalesce(day, file_day) IS NOT NULL AND coalesce(cost, TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DOUBLE)) IS NOT NULL
