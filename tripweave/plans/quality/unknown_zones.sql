WITH used AS (
    SELECT 'raw18_trips.' || unnest(['resdep', 'ordep', 'destdep']) AS source_column,
           unnest([left(resdep, 2), string_split(ordep, '.')[1], string_split(destdep, '.')[1]]) AS code
    FROM raw18_trips
    UNION ALL
    SELECT 'raw10_households.' || unnest(['resdep', 'rescomm']), unnest([resdep, rescomm]) FROM raw10_households
    UNION ALL
    SELECT 'raw10_persons.resdep', resdep FROM raw10_persons
    UNION ALL
    SELECT 'raw10_trips.' || unnest(['ordep', 'destdep', 'orcomm', 'destcomm']),
           unnest([ordep, destdep, orcomm, destcomm])
    FROM raw10_trips
)
SELECT source_column, code, count(*) AS row_count
FROM used
WHERE if(source_column LIKE '%dep', code IN (SELECT dep FROM raw_zones), code IN (SELECT depcom FROM raw_zones))
      IS NOT TRUE
GROUP BY ALL
