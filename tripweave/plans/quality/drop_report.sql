-- uses: numbered_2018_persons linked_persons untimed_persons
SELECT 2018 AS survey, count(*) FILTER (WHERE is_incomplete) AS dropped_persons, count(*) AS total_persons
FROM numbered_2018_persons
UNION ALL
SELECT 2010, (SELECT count(*) FROM untimed_persons), (SELECT count(*) FROM linked_persons)
