-- uses: numbered_2018_persons
SELECT survey_household_person_id, person_id FROM numbered_2018_persons WHERE NOT is_incomplete
