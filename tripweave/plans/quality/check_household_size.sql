-- uses: linked_households linked_persons
SELECT household_id, h.nquest AS survey_household_id, mnp AS household_size, count(person_id) AS linked_persons
FROM linked_households h
LEFT JOIN linked_persons p USING (household_id)
GROUP BY household_id, h.nquest, mnp
HAVING count(person_id) <> mnp
