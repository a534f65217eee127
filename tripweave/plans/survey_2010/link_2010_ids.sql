-- uses: linked_households linked_persons linked_trips
SELECT 'household' AS record_kind, household_id AS record_id, src_row, household_id, NULL::BIGINT AS person_id
FROM linked_households
UNION ALL
SELECT 'person', person_id, src_row, household_id, person_id FROM linked_persons
UNION ALL
SELECT 'trip', trip_id, src_row, household_id, person_id FROM linked_trips
