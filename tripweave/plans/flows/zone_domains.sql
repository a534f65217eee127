SELECT zone_level, code, count(*) AS zones
FROM (
    SELECT unnest(['iris', 'commune', 'departement']) AS zone_level, unnest([code_iris, depcom, dep]) AS code
    FROM raw_zones
    WHERE reg = 11
)
GROUP BY ALL
