-- uses: outsiders_2018 outsiders_2010
SELECT 2018 AS survey, * FROM outsiders_2018
UNION ALL
SELECT 2010, * FROM outsiders_2010
